-- uses: unit_values, period_calendar
WITH weighed AS (
    SELECT
        id_pais,
        anio,
        unit_value,
        2 * sum(peso_t_miles::TEXT::DECIMAL(30, 12)) OVER (same_group ORDER BY unit_value)
            >= sum(peso_t_miles::TEXT::DECIMAL(30, 12)) OVER same_group AS reaches_half
    FROM unit_values
    JOIN period_calendar USING (id_periodo)
    WINDOW same_group AS (PARTITION BY id_pais, anio)
)
SELECT
    id_pais,
    anio,
    count(*) AS n_facts,
    quantile_cont(unit_value, 0.1) AS p10,
    quantile_cont(unit_value, 0.5) AS p50,
    quantile_cont(unit_value, 0.9) AS p90,
    min(unit_value) FILTER (reaches_half) AS weighted_median
FROM weighed
GROUP BY id_pais, anio
