-- Mean price of each grade by week, in USD per quintal. The load stores a blank cell as zero.
SELECT
    g.nombre_grado AS series,
    concat(p.anio, '-W', lpad(CAST(f.semana AS STRING), 2, '0')) AS label,
    avg(f.valor_fob) AS value
FROM fact_precios_fob AS f
JOIN dim_periodo_precio AS p USING (id_periodo_precio)
JOIN dim_grado AS g USING (id_grado)
WHERE f.valor_fob > 0 AND p.anio BETWEEN 1900 AND 2100 AND f.semana BETWEEN 1 AND 53
GROUP BY g.nombre_grado, p.anio, f.semana
