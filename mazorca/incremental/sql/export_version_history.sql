-- uses: ordered_export_rows
WITH counting AS (
    SELECT * FROM ordered_export_rows
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id_exportacion, received_at)
),
opening AS (
    SELECT * FROM counting
    WINDOW in_time AS (PARTITION BY id_exportacion ORDER BY received_at)
    QUALIFY id_pais IS DISTINCT FROM lag(id_pais) OVER in_time
        OR id_periodo IS DISTINCT FROM lag(id_periodo) OVER in_time
        OR peso_t_miles IS DISTINCT FROM lag(peso_t_miles) OVER in_time
        OR fob_usd_miles IS DISTINCT FROM lag(fob_usd_miles) OVER in_time
)
SELECT
    id_exportacion,
    (row_number() OVER in_time)::INT AS version_no,
    id_pais,
    id_periodo,
    peso_t_miles,
    fob_usd_miles,
    received_at AS valid_from,
    lead(received_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM opening
WINDOW in_time AS (PARTITION BY id_exportacion ORDER BY received_at)
