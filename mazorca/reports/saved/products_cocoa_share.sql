-- Cocoa's share of the value of all exported products, by year.
SELECT
    'Cacao' AS series,
    f.anio AS label,
    sum(CASE WHEN p.categoria = 'Cacao' THEN f.valor_fob_miles_usd ELSE 0 END)
        / nullif(sum(f.valor_fob_miles_usd), 0) AS value
FROM fact_exportaciones AS f
JOIN dim_producto AS p USING (producto_id)
GROUP BY f.anio
