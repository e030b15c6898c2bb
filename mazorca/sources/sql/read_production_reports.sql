WITH after_titles AS (
    SELECT * FROM production_lines
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) > 2
),
body AS (
    SELECT
        *,
        array_to_string(
            [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''
        ) AS line
    FROM after_titles
    WHERE octet_length(line_bytes) > 0
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) > 1
),
parsed AS (
    SELECT
        *,
        [
            nullif(unquoted(cell), '')
            FOR cell IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
        ] AS cells
    FROM body
)
SELECT
    file_id,
    line_no,
    anio,
    last_value(if(cells[2] IS NULL, NULL, cells[1]) IGNORE NULLS) OVER above AS region,
    last_value(cells[2] IGNORE NULLS) OVER above AS provincia,
    if(cells[2] IS NULL, cells[1], NULL) AS row_label,
    cells[3] AS tipo_cultivo,
    grouped_number(cells[4]) AS sup_plantada_ha,
    grouped_number(cells[5]) AS sup_cosechada_ha,
    grouped_number(cells[6]) AS produccion_tm,
    grouped_number(cells[7]) AS ventas_tm
FROM parsed
WINDOW above AS (PARTITION BY file_id ORDER BY line_no)
