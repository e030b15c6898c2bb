-- uses: price_moving_stats
WITH levels AS (
    SELECT
        *,
        max(valor_fob) OVER (PARTITION BY sender_id, id_grado ORDER BY week_start) AS highest,
        valor_fob / highest AS level
    FROM price_moving_stats
),
troughs AS (
    SELECT sender_id, id_grado, week_start AS trough_week, highest AS peak_price
    FROM levels
    QUALIFY row_number() OVER (
        PARTITION BY sender_id, id_grado ORDER BY round(level, 12), week_start
    ) = 1
)
SELECT
    sender_id,
    id_grado,
    count(*) AS n_quotes,
    min(level) AS lowest_level,
    min(week_start) FILTER (valor_fob = peak_price) AS peak_week,
    trough_week,
    stddev_samp(ln(weekly_factor)) AS volatility
FROM levels
JOIN troughs USING (sender_id, id_grado)
GROUP BY sender_id, id_grado, trough_week
