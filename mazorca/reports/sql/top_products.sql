-- uses: product_facts
WITH yearly AS (
    SELECT anio, nombre_producto, categoria, sum(peso_toneladas) peso, sum(valor_fob_miles_usd) fob
    FROM product_facts
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY anio ORDER BY round(fob, 4) DESC, nombre_producto) rank_no,
        fob / nullif(sum(fob) OVER (PARTITION BY anio), 0) AS fob_share
    FROM yearly
)
SELECT
    later.anio,
    later.rank_no,
    later.nombre_producto,
    later.categoria,
    later.peso AS peso_toneladas,
    later.fob AS valor_fob_miles_usd,
    later.fob_share,
    earlier.rank_no AS previous_rank
FROM ranked AS later
LEFT JOIN ranked AS earlier
    ON earlier.nombre_producto = later.nombre_producto AND earlier.anio = later.anio - 1
WHERE later.rank_no <= 20
