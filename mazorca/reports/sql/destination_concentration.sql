-- uses: export_facts, period_calendar
WITH routes AS (
    SELECT sender_id, anio, id_pais, sum(fob_usd_miles) AS fob
    FROM export_facts
    JOIN period_calendar USING (id_periodo)
    WHERE fob_usd_miles > 0 AND id_pais <> 0
    GROUP BY ALL
)
SELECT
    sender_id,
    anio,
    sum(fob) AS fob_usd_miles,
    count(*) AS n_countries,
    sum(fob * fob) / (sum(fob) * sum(fob)) AS hhi,
    first(id_pais ORDER BY round(fob, 4) DESC, id_pais) AS top_pais,
    first(fob ORDER BY round(fob, 4) DESC, id_pais) / sum(fob) AS top_share,
    list_sum(list(fob ORDER BY round(fob, 4) DESC, id_pais)[:3]) / sum(fob) AS top3_share
FROM routes
GROUP BY sender_id, anio
