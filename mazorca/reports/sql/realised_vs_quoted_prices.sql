-- uses: unit_values, period_calendar, upsert_weekly_prices
WITH both_sides AS (
    SELECT sender_id, month_start, peso_t_miles, fob_usd_miles
    FROM unit_values
    JOIN period_calendar USING (id_periodo)
    UNION ALL BY NAME
    SELECT sender_id, date_trunc('month', week_start + 3)::DATE AS month_start, valor_fob
    FROM upsert_weekly_prices
    WHERE id_grado = 1
)
SELECT
    sender_id,
    month_start,
    count(peso_t_miles) AS n_facts,
    count(valor_fob) AS n_quotes,
    45.36 * sum(fob_usd_miles) / sum(peso_t_miles) AS realised_price,
    avg(valor_fob) AS quoted_price,
    realised_price / quoted_price AS ratio
FROM both_sides
GROUP BY sender_id, month_start
