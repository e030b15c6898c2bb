-- The product facts before keys are assigned.
-- uses: product_pairs
SELECT
    file_id,
    line_no,
    anio,
    producto AS nombre_producto,
    grouped_number(peso_text) AS peso_toneladas,
    grouped_number(fob_text) AS valor_fob_miles_usd,
    CASE
        WHEN lower(producto) LIKE '%cacao%' THEN 'Cacao'
        WHEN lower(producto) LIKE '%banano%' THEN 'Banano'
        WHEN lower(producto) LIKE '%cafe%' THEN 'Café'
        WHEN lower(producto) LIKE '%madera%' THEN 'Madera'
        WHEN lower(producto) LIKE '%palma%' THEN 'Aceite de Palma'
        WHEN regexp_matches(lower(producto), 'rosa|flor') THEN 'Flores'
        ELSE 'Otros'
    END AS categoria
FROM product_pairs
WHERE peso_toneladas IS NOT NULL AND valor_fob_miles_usd IS NOT NULL
