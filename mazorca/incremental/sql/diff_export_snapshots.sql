-- uses: ordered_export_rows, upsert_export_facts
WITH earlier AS (
    SELECT * FROM ordered_export_rows
    WHERE received_at < TIMESTAMP '2025-01-01'
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id_exportacion)
)
SELECT
    id_exportacion,
    if(earlier.row_no IS NULL, 'inserted', 'updated') AS change_kind,
    if(earlier.row_no IS NULL, NULL, concat_ws(
        ',',
        if(earlier.id_pais <> later.id_pais, 'id_pais', NULL),
        if(earlier.id_periodo <> later.id_periodo, 'id_periodo', NULL),
        if(earlier.peso_t_miles IS DISTINCT FROM later.peso_t_miles, 'peso_t_miles', NULL),
        if(earlier.fob_usd_miles IS DISTINCT FROM later.fob_usd_miles, 'fob_usd_miles', NULL)
    )) AS changed_columns,
    earlier.fob_usd_miles AS old_fob,
    later.fob_usd_miles AS new_fob
FROM upsert_export_facts AS later
LEFT JOIN earlier USING (id_exportacion)
WHERE change_kind = 'inserted' OR changed_columns <> ''
