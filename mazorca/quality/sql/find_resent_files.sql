-- uses: decoded_product_files
WITH files AS (
    SELECT
        'price_files' AS source_table, file_id, sender_id, received_at,
        encode(file_text) AS content,
        regexp_replace(file_text, '^\x{FEFF}', '') AS text
    FROM price_files
    UNION ALL
    SELECT 'product_files', file_id, sender_id, received_at, file_bytes, text
    FROM decoded_product_files
)
SELECT
    source_table,
    file_id,
    sender_id,
    first_value(file_id) OVER copies AS original_file_id,
    count(*) OVER copies AS n_copies,
    content = first_value(content) OVER copies AS same_bytes
FROM files
WHERE text <> ''
WINDOW copies AS (
    PARTITION BY source_table, sender_id, replace(text, chr(13) || chr(10), chr(10))
    ORDER BY received_at, file_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY file_id <> original_file_id
