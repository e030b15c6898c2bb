-- uses: export_facts, period_calendar
WITH monthly AS (
    SELECT id_pais, month_start, count(*) AS n, sum(fob_usd_miles) AS fob
    FROM export_facts
    JOIN period_calendar USING (id_periodo)
    GROUP BY ALL
),
months AS (
    SELECT
        id_pais,
        unnest(generate_series(
            min(month_start), (SELECT max(month_start) FROM monthly), INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM monthly
    GROUP BY id_pais
),
filled AS (
    SELECT id_pais, month_start, coalesce(n, 0) AS n_facts, coalesce(fob, 0) AS fob_usd_miles
    FROM months
    LEFT JOIN monthly USING (id_pais, month_start)
)
SELECT
    *,
    sum(fob_usd_miles) OVER (PARTITION BY id_pais, year(month_start) ORDER BY month_start) fob_ytd,
    sum(fob_usd_miles) OVER (series ROWS 11 PRECEDING) AS fob_12m,
    if(
        round(lag(fob_usd_miles, 12) OVER series, 4) > 0,
        fob_usd_miles / lag(fob_usd_miles, 12) OVER series,
        NULL
    ) AS yoy_factor
FROM filled
WINDOW series AS (PARTITION BY id_pais ORDER BY month_start)
