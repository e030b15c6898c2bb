-- uses: export_facts, period_calendar
WITH facts AS (
    SELECT export_facts.*, coalesce(anio, 0) AS anio, coalesce(quarter_no, 0) AS quarter_no
    FROM export_facts
    LEFT JOIN period_calendar USING (id_periodo)
)
SELECT
    anio,
    quarter_no,
    id_pais,
    count(*) AS n_facts,
    count(DISTINCT sender_id) AS n_senders,
    coalesce(sum(peso_t_miles), 0) AS peso_t_miles,
    coalesce(sum(fob_usd_miles), 0) AS fob_usd_miles
FROM facts
GROUP BY CUBE (anio, quarter_no, id_pais)
HAVING count(*) > 0
