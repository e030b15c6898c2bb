-- uses: decoded_product_files
SELECT file_id, encoding, used_bom, octet_length(file_bytes) AS n_bytes, length(text) AS n_chars
FROM decoded_product_files
