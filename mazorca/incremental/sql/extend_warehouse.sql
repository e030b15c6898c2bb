-- uses: product_facts, read_price_files, read_production_reports, country_star_amounts
-- uses: load_products_star, load_prices_star, load_production_star, warehouse_tables
-- The facts of a full load are marked as late or not, and numbered again with the late ones last.
WITH product_origins AS (
    SELECT row_number() OVER (ORDER BY file_id, line_no, anio) AS id, year(received_at) >= 2025 AS late
    FROM product_facts JOIN product_files USING (file_id)
),
price_origins AS (
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS id, year(received_at) >= 2025 AS late
    FROM read_price_files JOIN price_files USING (file_id)
),
production_origins AS (
    SELECT
        row_number() OVER (ORDER BY file_id, line_no) AS id,
        file_id NOT IN (SELECT file_id FROM production_lines WHERE anio < 2025) AS late
    FROM read_production_reports
    WHERE provincia IS NOT NULL AND produccion_tm IS NOT NULL
),
products AS (
    SELECT *, row_number() OVER (ORDER BY late, id_exportacion) AS number
    FROM load_products_star JOIN product_origins ON id = id_exportacion
),
prices AS (
    SELECT *, row_number() OVER (ORDER BY late, id_precio) AS number
    FROM load_prices_star JOIN price_origins ON id = (id_precio + 2) // 3
),
production AS (
    SELECT *, row_number() OVER (ORDER BY late, id_registro) AS number
    FROM load_production_star JOIN production_origins ON id = id_registro
),
mentions (table_name, member, name, late, number) AS (
    SELECT 'dim_producto', producto_id, nombre_producto, late, number FROM products
    UNION ALL
    SELECT 'dim_periodo_precio', id_periodo_precio::TEXT, mes, late, number FROM prices
    UNION ALL
    SELECT 'dim_provincia', id_provincia, nombre_provincia, late, number FROM production
    UNION ALL
    SELECT 'dim_tipo_cultivo', id_tipo_cultivo, nombre_tipo_cultivo, late, number FROM production
),
amounts (table_name, late, number, amount) AS (
    SELECT
        table_name,
        min(late),
        row_number() OVER (PARTITION BY table_name ORDER BY min(number)),
        length(name)::DOUBLE
    FROM mentions
    GROUP BY table_name, member, name
    UNION ALL
    SELECT 'dim_grado', false, unnest([1, 2, 3]), length('Cacao_Grado_1')
    UNION ALL
    SELECT 'fact_exportaciones', late, number, valor_fob_miles_usd FROM products
    UNION ALL
    SELECT 'fact_precios_fob', late, number, valor_fob FROM prices
    UNION ALL
    SELECT 'fact_produccion_superficie', late, number, produccion_tm FROM production
    UNION ALL
    SELECT table_name, coalesce(year(received_at) >= 2025, false), number, amount
    FROM country_star_amounts
),
loads AS (SELECT unnest([1, 2, 3]) AS load_no, table_name FROM warehouse_tables)
SELECT
    load_no,
    loads.table_name,
    count(number) AS n_rows,
    coalesce(sum(amount), 0) AS control_total,
    coalesce(sum(amount * number), 0) AS id_weighted_total
FROM loads
LEFT JOIN amounts ON amounts.table_name = loads.table_name AND late::INT < load_no
GROUP BY load_no, loads.table_name
