-- uses: export_facts
-- Each row of the countries star with the number in its key and its control amount.
SELECT
    'fact_exportaciones_pais' AS table_name,
    id_exportacion AS number,
    fob_usd_miles AS amount,
    received_at
FROM export_facts
UNION ALL
SELECT 'dim_pais', coalesce(id_pais, 0), greatest(length(nombre_pais), 1), NULL FROM country_list
UNION ALL
SELECT 'dim_periodo', coalesce(id_periodo, 0), greatest(length(mes), 1), NULL FROM period_list
