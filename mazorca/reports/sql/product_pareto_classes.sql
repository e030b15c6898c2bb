-- uses: product_facts
WITH products AS (
    SELECT nombre_producto, round(sum(valor_fob_miles_usd), 4) AS fob
    FROM product_facts
    GROUP BY nombre_producto
    HAVING fob > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER by_value AS rank_no,
        sum(fob) OVER by_value AS so_far,
        sum(fob) OVER () AS whole
    FROM products
    WINDOW by_value AS (ORDER BY fob DESC, nombre_producto)
)
SELECT
    nombre_producto,
    fob AS valor_fob_miles_usd,
    rank_no,
    so_far / whole AS cumulative_share,
    CASE
        WHEN (so_far - fob) / whole < 0.8 THEN 'A'
        WHEN (so_far - fob) / whole < 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
