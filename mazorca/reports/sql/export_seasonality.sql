-- uses: export_facts, period_calendar
WITH shares AS (
    SELECT
        id_pais,
        anio,
        month_no,
        sum(peso_t_miles) / sum(sum(peso_t_miles)) OVER (PARTITION BY id_pais, anio) AS share
    FROM export_facts
    JOIN period_calendar USING (id_periodo)
    WHERE peso_t_miles > 0
    GROUP BY id_pais, anio, month_no
),
months AS (
    SELECT id_pais, count(DISTINCT anio) AS n_years, unnest(generate_series(1, 12))::INT AS month_no
    FROM shares
    GROUP BY id_pais
)
SELECT
    id_pais,
    month_no,
    n_years,
    count(share) AS n_active_years,
    12 * coalesce(sum(share), 0) / n_years AS seasonal_index
FROM months
LEFT JOIN shares USING (id_pais, month_no)
GROUP BY id_pais, month_no, n_years
