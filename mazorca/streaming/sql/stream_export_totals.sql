-- uses: export_facts, period_calendar, country_names
SELECT
    id_pais,
    month_start,
    nombre_pais,
    count(*) AS n_facts,
    coalesce(sum(peso_t_miles), 0) AS peso_t_miles,
    coalesce(sum(fob_usd_miles), 0) AS fob_usd_miles,
    max(received_at) AS last_received
FROM export_facts
LEFT JOIN period_calendar USING (id_periodo)
LEFT JOIN country_names USING (id_pais)
GROUP BY ALL
