-- uses: quarantine_export_rows
WITH sizes AS (
    SELECT sender_id, year(received_at)::INT AS received_year, count(*) AS n_rows
    FROM export_rows
    GROUP BY ALL
),
faults AS (
    SELECT sender_id, year(received_at) AS received_year, reasons FROM quarantine_export_rows
)
SELECT
    sizes.*,
    count(*) FILTER (contains(reasons, 'no_id')) AS n_no_id,
    count(*) FILTER (contains(reasons, 'unknown_country')) AS n_unknown_country,
    count(*) FILTER (contains(reasons, 'unknown_period')) AS n_unknown_period,
    count(*) FILTER (contains(reasons, 'bad_peso')) AS n_bad_peso,
    count(*) FILTER (contains(reasons, 'bad_fob')) AS n_bad_fob,
    count(reasons) / any_value(n_rows) AS fault_share
FROM sizes
LEFT JOIN faults USING (sender_id, received_year)
GROUP BY ALL
