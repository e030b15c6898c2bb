-- The non-blank lines of the product files as cells; rows 1 and 2 of a file are its headers.
-- uses: decoded_product_files
WITH split AS (
    SELECT file_id, regexp_split_to_array(text, '\r?\n') AS lines FROM decoded_product_files
),
lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split
),
parsed AS (
    SELECT
        file_id,
        line_no,
        [
            unquoted(cell)
            FOR cell IN regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)
        ] AS cells
    FROM lines
)
SELECT
    *,
    trimmed(cells[1]) AS producto,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no
FROM parsed
WHERE array_to_string(cells, '') <> ''
