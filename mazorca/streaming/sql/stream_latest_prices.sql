-- uses: upsert_weekly_prices
SELECT
    sender_id,
    id_grado,
    week_start,
    valor_fob,
    file_id,
    lag(week_start) OVER series AS previous_week,
    lag(valor_fob) OVER series AS previous_price,
    valor_fob / previous_price AS change_factor
FROM upsert_weekly_prices
WINDOW series AS (PARTITION BY sender_id, id_grado ORDER BY week_start)
QUALIFY lead(week_start) OVER series IS NULL
