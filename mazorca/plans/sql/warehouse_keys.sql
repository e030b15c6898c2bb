-- Every stored key of the eleven tables, one row per table row and key column.
-- uses: load_products_star, export_facts, load_prices_star, load_production_star
SELECT DISTINCT 'dim_producto' AS table_name, 'producto_id' AS column_name, producto_id AS key_value
FROM load_products_star
UNION ALL SELECT 'fact_exportaciones', 'id_exportacion', id_exportacion FROM load_products_star
UNION ALL SELECT 'fact_exportaciones', 'producto_id', producto_id FROM load_products_star
UNION ALL SELECT 'dim_pais', 'id_pais', coalesce(id_pais, 0) FROM country_list
UNION ALL SELECT 'dim_periodo', 'id_periodo', coalesce(id_periodo, 0) FROM period_list
UNION ALL SELECT 'fact_exportaciones_pais', 'id_exportacion', id_exportacion FROM export_facts
UNION ALL SELECT 'fact_exportaciones_pais', 'id_pais', id_pais FROM export_facts
UNION ALL SELECT 'fact_exportaciones_pais', 'id_periodo', id_periodo FROM export_facts
UNION ALL
SELECT DISTINCT 'dim_periodo_precio', 'id_periodo_precio', id_periodo_precio FROM load_prices_star
UNION ALL SELECT 'dim_grado', 'id_grado', unnest([1, 2, 3])
UNION ALL SELECT 'fact_precios_fob', 'id_precio', id_precio FROM load_prices_star
UNION ALL SELECT 'fact_precios_fob', 'id_periodo_precio', id_periodo_precio FROM load_prices_star
UNION ALL SELECT 'fact_precios_fob', 'id_grado', id_grado FROM load_prices_star
UNION ALL SELECT DISTINCT 'dim_provincia', 'id_provincia', id_provincia FROM load_production_star
UNION ALL
SELECT DISTINCT 'dim_tipo_cultivo', 'id_tipo_cultivo', id_tipo_cultivo FROM load_production_star
UNION ALL SELECT 'fact_produccion_superficie', 'id_registro', id_registro FROM load_production_star
UNION ALL
SELECT 'fact_produccion_superficie', 'id_provincia', id_provincia FROM load_production_star
UNION ALL
SELECT 'fact_produccion_superficie', 'id_tipo_cultivo', id_tipo_cultivo FROM load_production_star
