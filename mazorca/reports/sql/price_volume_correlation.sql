-- uses: export_facts, period_calendar, upsert_weekly_prices
WITH tonnage AS (
    SELECT
        id_pais, month_start, ln(sum(peso_t_miles)) AS y,
        unnest([0, 1, 2, 3, 4, 5, 6]) AS lag_months
    FROM export_facts
    JOIN period_calendar USING (id_periodo)
    WHERE peso_t_miles > 0
    GROUP BY id_pais, month_start
),
prices AS (
    SELECT date_trunc('month', week_start + 3) AS price_month, ln(avg(valor_fob)) AS x
    FROM upsert_weekly_prices
    WHERE id_grado = 1
    GROUP BY 1
)
SELECT
    id_pais,
    lag_months,
    count(*) AS n_months,
    if(min(x) < max(x) AND min(y) < max(y), regr_slope(y, x), NULL) AS elasticity,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM tonnage
JOIN prices ON price_month = month_start - to_months(lag_months)
GROUP BY id_pais, lag_months
HAVING count(*) >= 12
