-- uses: product_facts
WITH products AS (
    SELECT
        nombre_producto,
        categoria,
        min([if(received_at < TIMESTAMP '2025-01-01', 1, 2), file_id, line_no]) AS first_fact,
        count(*) AS n_facts
    FROM product_facts
    JOIN product_files USING (file_id)
    GROUP BY ALL
)
SELECT
    printf('P%03d', row_number() OVER (ORDER BY first_fact)) AS producto_id,
    nombre_producto,
    categoria,
    first_fact[1]::INT AS first_load,
    n_facts
FROM products
