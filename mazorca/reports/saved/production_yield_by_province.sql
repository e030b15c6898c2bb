-- Tonnes per harvested hectare by province, grouped by region.
SELECT
    coalesce(lower(p.region), 'sin región') AS series,
    lower(p.nombre_provincia) AS label,
    sum(f.produccion_tm) / sum(f.sup_cosechada_ha) AS value
FROM fact_produccion_superficie AS f
JOIN dim_provincia AS p USING (id_provincia)
WHERE f.sup_cosechada_ha > 0
GROUP BY 1, 2
