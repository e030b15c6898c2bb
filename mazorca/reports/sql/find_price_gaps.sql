-- uses: upsert_weekly_prices
SELECT
    sender_id,
    id_grado,
    week_start + 7 AS gap_start,
    lead(week_start) OVER series - 7 AS gap_end,
    ((gap_end - week_start) // 7)::INT AS n_weeks,
    valor_fob AS price_before,
    lead(valor_fob) OVER series AS price_after
FROM upsert_weekly_prices
WINDOW series AS (PARTITION BY sender_id, id_grado ORDER BY week_start)
QUALIFY n_weeks > 0
