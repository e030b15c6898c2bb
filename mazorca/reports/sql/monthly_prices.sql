-- uses: load_prices_star, month_names
SELECT
    anio,
    month_no,
    id_grado,
    nombre_grado,
    count(*) AS n_facts,
    count(*) FILTER (valor_fob > 0) AS n_prices,
    avg(valor_fob) FILTER (valor_fob > 0) AS avg_price,
    min(valor_fob) FILTER (valor_fob > 0) AS min_price,
    max(valor_fob) FILTER (valor_fob > 0) AS max_price
FROM load_prices_star
LEFT JOIN month_names ON month_name = lower(trimmed(mes))
GROUP BY ALL
