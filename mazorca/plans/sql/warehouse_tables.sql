-- The eleven tables with their job and primary key.
SELECT * FROM (
    VALUES
        ('products', 'dim_producto', 'producto_id'),
        ('products', 'fact_exportaciones', 'id_exportacion'),
        ('countries', 'dim_pais', 'id_pais'),
        ('countries', 'dim_periodo', 'id_periodo'),
        ('countries', 'fact_exportaciones_pais', 'id_exportacion'),
        ('prices', 'dim_periodo_precio', 'id_periodo_precio'),
        ('prices', 'dim_grado', 'id_grado'),
        ('prices', 'fact_precios_fob', 'id_precio'),
        ('production', 'dim_provincia', 'id_provincia'),
        ('production', 'dim_tipo_cultivo', 'id_tipo_cultivo'),
        ('production', 'fact_produccion_superficie', 'id_registro')
) AS listed (job, table_name, column_name)
