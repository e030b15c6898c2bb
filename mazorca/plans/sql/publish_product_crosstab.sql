-- uses: product_facts
SELECT
    nombre_producto,
    sum(peso_toneladas) FILTER (anio = 2021) AS peso_2021,
    sum(valor_fob_miles_usd) FILTER (anio = 2021) AS fob_2021,
    sum(peso_toneladas) FILTER (anio = 2022) AS peso_2022,
    sum(valor_fob_miles_usd) FILTER (anio = 2022) AS fob_2022,
    sum(peso_toneladas) FILTER (anio = 2023) AS peso_2023,
    sum(valor_fob_miles_usd) FILTER (anio = 2023) AS fob_2023,
    sum(peso_toneladas) FILTER (anio = 2024) AS peso_2024,
    sum(valor_fob_miles_usd) FILTER (anio = 2024) AS fob_2024,
    sum(peso_toneladas) FILTER (anio = 2025) AS peso_2025,
    sum(valor_fob_miles_usd) FILTER (anio = 2025) AS fob_2025
FROM product_facts
GROUP BY nombre_producto
