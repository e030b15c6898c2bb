-- uses: read_production_reports
WITH yields AS (
    SELECT
        anio,
        coalesce(lower(trimmed(region)), '') AS region,
        lower(trimmed(provincia)) AS provincia,
        coalesce(lower(trimmed(tipo_cultivo)), '') AS tipo_cultivo,
        sum(sup_cosechada_ha) AS sup_cosechada_ha,
        sum(produccion_tm) AS produccion_tm,
        sum(produccion_tm) / sum(sup_cosechada_ha) AS yield_tm_ha
    FROM read_production_reports
    WHERE provincia IS NOT NULL AND row_label IS NULL
        AND anio IS NOT NULL AND produccion_tm >= 0 AND sup_cosechada_ha > 0
    GROUP BY 1, 2, 3, 4
),
regions AS (
    SELECT anio, region, tipo_cultivo, sum(produccion_tm) / sum(sup_cosechada_ha) AS region_yield
    FROM yields
    GROUP BY ALL
),
year_before AS (
    SELECT anio + 1 AS anio, region, provincia, tipo_cultivo, yield_tm_ha AS earlier FROM yields
)
SELECT
    yields.*,
    yield_tm_ha / nullif(region_yield, 0) AS region_index,
    yield_tm_ha / nullif(earlier, 0) AS previous_index
FROM yields
JOIN regions USING (anio, region, tipo_cultivo)
LEFT JOIN year_before USING (anio, region, provincia, tipo_cultivo)
