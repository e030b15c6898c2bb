-- The non-empty lines of the price files as cells; row 1 of a file is its header.
WITH split AS (
    SELECT
        file_id, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM price_files
),
lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split
)
SELECT
    file_id,
    line_no,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
    [
        unquoted(cell) FOR cell IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS cells
FROM lines
WHERE line <> ''
