-- uses: upsert_weekly_prices
SELECT
    sender_id,
    id_grado,
    week_start,
    valor_fob,
    if(lag(week_start) OVER series = week_start - 7, valor_fob / lag(valor_fob) OVER series, NULL)
        AS weekly_factor,
    avg(valor_fob) OVER (series RANGE INTERVAL 21 DAYS PRECEDING) AS mean_4w,
    avg(valor_fob) OVER (series RANGE INTERVAL 84 DAYS PRECEDING) AS mean_13w,
    count(*) OVER (series RANGE INTERVAL 84 DAYS PRECEDING) AS n_13w,
    min(valor_fob) OVER (series RANGE INTERVAL 357 DAYS PRECEDING) AS low_52w,
    max(valor_fob) OVER (series RANGE INTERVAL 357 DAYS PRECEDING) AS high_52w
FROM upsert_weekly_prices
WINDOW series AS (PARTITION BY sender_id, id_grado ORDER BY week_start)
