-- Export value of each product category by year, in thousands of USD.
SELECT p.categoria AS series, f.anio AS label, sum(f.valor_fob_miles_usd) AS value
FROM fact_exportaciones AS f
JOIN dim_producto AS p USING (producto_id)
GROUP BY p.categoria, f.anio
