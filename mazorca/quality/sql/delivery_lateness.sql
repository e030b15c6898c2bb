-- uses: period_calendar
WITH delays AS (
    SELECT month_start, sender_id, (received_at::DATE - last_day(month_start))::INT AS delay
    FROM export_rows
    JOIN period_calendar USING (id_periodo)
),
ranked AS (
    SELECT
        *,
        20 * count(*) OVER (PARTITION BY month_start ORDER BY delay)
            >= 19 * count(*) OVER (PARTITION BY month_start) AS reaches_95
    FROM delays
)
SELECT
    month_start,
    count(*) AS n_facts,
    avg((delay <= 15)::INT) AS share_15,
    avg((delay <= 30)::INT) AS share_30,
    avg((delay <= 90)::INT) AS share_90,
    min(delay) FILTER (reaches_95) AS days_to_95,
    max(delay) AS max_days,
    count(DISTINCT sender_id) FILTER (delay > 30) AS n_late_senders
FROM ranked
GROUP BY month_start
