-- uses: export_facts, period_calendar, upsert_weekly_prices
WITH facts AS (
    SELECT export_facts.*, last_day(month_start) AS month_end
    FROM export_facts
    LEFT JOIN period_calendar USING (id_periodo)
),
quotes AS (
    SELECT * FROM upsert_weekly_prices WHERE id_grado = 1
)
SELECT
    id_exportacion,
    facts.sender_id,
    id_periodo,
    peso_t_miles,
    fob_usd_miles,
    week_start AS quote_week,
    valor_fob AS quote_price,
    peso_t_miles * valor_fob / 45.36 AS quoted_usd_miles
FROM facts
ASOF LEFT JOIN quotes ON facts.sender_id = quotes.sender_id AND month_end >= week_start
