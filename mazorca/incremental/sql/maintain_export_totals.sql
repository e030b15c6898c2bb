-- uses: upsert_export_facts
SELECT
    id_pais,
    id_periodo,
    count(*) AS n_exports,
    coalesce(sum(peso_t_miles), 0) AS peso_t_miles,
    coalesce(sum(fob_usd_miles), 0) AS fob_usd_miles
FROM upsert_export_facts
GROUP BY ALL
