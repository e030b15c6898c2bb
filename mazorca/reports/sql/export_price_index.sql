-- uses: unit_values, period_calendar
WITH routes AS (
    SELECT
        sender_id,
        id_pais,
        month_start,
        dense_rank() OVER (ORDER BY month_start) AS step,
        sum(peso_t_miles) AS q,
        sum(fob_usd_miles) / sum(peso_t_miles) AS p
    FROM unit_values
    JOIN period_calendar USING (id_periodo)
    GROUP BY sender_id, id_pais, month_start
),
links AS (
    SELECT
        later.month_start,
        count(base.step) AS n_routes,
        coalesce(sum(later.p * base.q) / sum(base.p * base.q), 1) AS laspeyres,
        coalesce(sum(later.p * later.q) FILTER (base.q > 0) / sum(base.p * later.q), 1) AS paasche
    FROM routes AS later
    LEFT JOIN routes AS base
        ON base.sender_id = later.sender_id
        AND base.id_pais = later.id_pais
        AND base.step = later.step - 1
    GROUP BY later.month_start
)
SELECT *, 100 * exp(sum(ln(laspeyres * paasche) / 2) OVER (ORDER BY month_start)) AS chained_index
FROM links
