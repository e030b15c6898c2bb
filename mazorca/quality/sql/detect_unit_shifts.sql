-- uses: unit_values
WITH senders AS (
    SELECT sender_id, id_periodo, count(*) AS n_facts, median(unit_value) AS sender_median
    FROM unit_values
    GROUP BY ALL
),
periods AS (
    SELECT id_periodo, median(unit_value) AS period_median FROM unit_values GROUP BY ALL
)
SELECT senders.*, period_median, sender_median / period_median AS ratio
FROM senders
JOIN periods USING (id_periodo)
WHERE n_facts >= 3 AND (ratio > 10 OR ratio < 0.1)
