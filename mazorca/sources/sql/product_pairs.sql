-- The two cells of every data line and loaded year whose columns each occur once.
-- uses: read_product_files
SELECT
    file_id,
    line_no,
    producto,
    left(column_name, 4)::INT AS anio,
    max(cell_text) FILTER (column_name LIKE '%Peso_t') AS peso_text,
    max(cell_text) FILTER (column_name LIKE '%miles') AS fob_text
FROM read_product_files
WHERE regexp_full_match(column_name, '202[1-5]_(Peso_t|FOB_USD_miles)')
GROUP BY ALL
HAVING count(*) = 2 AND count(DISTINCT column_name) = 2
