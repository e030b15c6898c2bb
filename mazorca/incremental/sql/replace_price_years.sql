-- uses: price_offers
WITH kept AS (
    SELECT * FROM price_offers
    QUALIFY rank() OVER (PARTITION BY sender_id, anio ORDER BY received_at DESC, file_id DESC) = 1
        AND line_no = max(line_no) OVER (PARTITION BY file_id, week_start, id_grado)
)
SELECT
    sender_id,
    anio,
    file_id,
    count(*) AS n_quotes,
    min(semana) AS first_week,
    max(semana) AS last_week,
    avg(valor_fob) AS mean_price
FROM kept
GROUP BY ALL
