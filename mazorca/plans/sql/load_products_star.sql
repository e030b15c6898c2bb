-- uses: product_facts
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY file_id, line_no, anio) AS id_exportacion
    FROM product_facts
),
seen AS (
    SELECT *, min(id_exportacion) OVER (PARTITION BY nombre_producto) AS first_fact FROM numbered
)
SELECT
    id_exportacion,
    printf('P%03d', dense_rank() OVER (ORDER BY first_fact)) AS producto_id,
    anio,
    peso_toneladas,
    valor_fob_miles_usd,
    nombre_producto,
    categoria,
    'Toneladas' AS unidad_medida
FROM seen
