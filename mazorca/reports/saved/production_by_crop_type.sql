-- Tonnes produced by region, split by crop type.
SELECT
    coalesce(lower(trim(c.nombre_tipo_cultivo)), 'sin tipo') AS series,
    coalesce(lower(p.region), 'sin región') AS label,
    sum(f.produccion_tm) AS value
FROM fact_produccion_superficie AS f
JOIN dim_provincia AS p USING (id_provincia)
JOIN dim_tipo_cultivo AS c USING (id_tipo_cultivo)
GROUP BY 1, 2
