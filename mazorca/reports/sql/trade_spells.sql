-- uses: export_facts, period_calendar
WITH months AS (
    SELECT sender_id, id_pais, month_start, sum(fob_usd_miles) AS fob
    FROM export_facts
    JOIN period_calendar USING (id_periodo)
    WHERE fob_usd_miles > 0 AND id_pais <> 0
    GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('month', lag(month_start) OVER route, month_start) - 1 AS away
    FROM months
    WINDOW route AS (PARTITION BY sender_id, id_pais ORDER BY month_start)
),
spells AS (
    SELECT *, count(*) FILTER (away > 0) OVER route AS spell
    FROM gaps
    WINDOW route AS (PARTITION BY sender_id, id_pais ORDER BY month_start)
)
SELECT
    sender_id,
    id_pais,
    min(month_start) AS first_month,
    max(month_start) AS last_month,
    count(*)::INT AS n_months,
    sum(fob) AS fob_usd_miles,
    nullif(max(away), 0)::INT AS months_away,
    max(month_start) = (SELECT max(month_start) FROM months) AS is_open
FROM spells
GROUP BY sender_id, id_pais, spell
