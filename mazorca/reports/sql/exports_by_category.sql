-- uses: load_products_star
SELECT
    categoria,
    anio,
    count(*) AS n_facts,
    count(DISTINCT producto_id) AS n_products,
    sum(peso_toneladas) AS peso_toneladas,
    sum(valor_fob_miles_usd) AS valor_fob_miles_usd,
    sum(valor_fob_miles_usd) / nullif(sum(peso_toneladas), 0) AS fob_per_tonne
FROM load_products_star
GROUP BY categoria, anio
