WITH gaps AS (
    SELECT *, received_at > lag(received_at) OVER sender + INTERVAL 30 MINUTES AS starts_anew
    FROM export_rows
    WINDOW sender AS (PARTITION BY sender_id ORDER BY received_at)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER sender AS delivery_no
    FROM gaps
    WINDOW sender AS (PARTITION BY sender_id ORDER BY received_at)
)
SELECT
    sender_id,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    count(*) AS n_rows,
    coalesce(sum(plain_number(fob)), 0) AS fob_usd_miles
FROM numbered
GROUP BY sender_id, delivery_no
