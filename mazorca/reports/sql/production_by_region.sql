-- uses: load_production_star
SELECT
    CASE grouping(region, nombre_provincia)
        WHEN 0 THEN 'province' WHEN 1 THEN 'region' ELSE 'total'
    END AS row_level,
    region,
    nombre_provincia,
    count(*) AS n_facts,
    sum(sup_plantada_ha) AS sup_plantada_ha,
    sum(sup_cosechada_ha) AS sup_cosechada_ha,
    sum(produccion_tm) AS produccion_tm,
    sum(ventas_tm) AS ventas_tm,
    sum(produccion_tm) FILTER (sup_cosechada_ha > 0)
        / sum(sup_cosechada_ha) FILTER (sup_cosechada_ha > 0) AS yield_tm_ha
FROM load_production_star
GROUP BY ROLLUP (region, nombre_provincia)
HAVING count(*) > 0
