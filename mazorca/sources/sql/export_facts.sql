-- The export records with blanks zero-filled and measures read.
SELECT
    coalesce(id_exportacion, 0) AS id_exportacion,
    coalesce(id_pais, 0) AS id_pais,
    coalesce(id_periodo, 0) AS id_periodo,
    if(coalesce(peso, '') = '', 0, plain_number(peso)) AS peso_t_miles,
    if(coalesce(fob, '') = '', 0, plain_number(fob)) AS fob_usd_miles,
    sender_id,
    received_at,
    export_rows.id_exportacion IS NOT NULL AS has_id
FROM export_rows
