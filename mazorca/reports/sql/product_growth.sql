-- uses: product_facts
WITH yearly AS (
    SELECT nombre_producto, anio, sum(peso_toneladas) AS peso, sum(valor_fob_miles_usd) AS fob
    FROM product_facts
    WHERE peso_toneladas > 0 AND valor_fob_miles_usd > 0
    GROUP BY ALL
)
SELECT
    nombre_producto,
    anio,
    peso AS peso_toneladas,
    fob AS valor_fob_miles_usd,
    if(lag(anio) OVER years = anio - 1, fob / lag(fob) OVER years, NULL) AS value_factor,
    if(lag(anio) OVER years = anio - 1, peso / lag(peso) OVER years, NULL) AS volume_factor,
    value_factor / volume_factor AS price_factor,
    pow(
        fob / first_value(fob) OVER years, 1 / nullif(anio - first_value(anio) OVER years, 0)
    ) AS yearly_factor
FROM yearly
WINDOW years AS (PARTITION BY nombre_producto ORDER BY anio)
