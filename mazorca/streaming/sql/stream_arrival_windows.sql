WITH copies AS (
    SELECT
        *,
        received_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start,
        plain_number(peso) AS peso_number,
        plain_number(fob) AS fob_number
    FROM export_rows
)
SELECT
    window_start,
    count(*) AS n_rows,
    count(*) FILTER (id_exportacion IS NULL OR id_pais IS NULL OR id_periodo IS NULL) n_missing_key,
    count(*) FILTER (peso_number IS NULL OR fob_number IS NULL) AS n_bad_measure,
    coalesce(sum(fob_number), 0) AS fob_usd_miles
FROM copies
GROUP BY window_start
