-- uses: read_production_reports
WITH numbered AS (
    SELECT
        * REPLACE (trimmed(region) AS region),
        trimmed(provincia) AS nombre_provincia,
        row_number() OVER (ORDER BY file_id, line_no) AS id_registro
    FROM read_production_reports
    WHERE provincia IS NOT NULL AND produccion_tm IS NOT NULL
),
seen AS (
    SELECT
        *,
        min(id_registro) OVER (PARTITION BY nombre_provincia, region) AS first_of_province,
        min(id_registro) OVER (PARTITION BY tipo_cultivo) AS first_of_crop_type
    FROM numbered
)
SELECT
    id_registro,
    printf('PRV%03d', dense_rank() OVER (ORDER BY first_of_province)) AS id_provincia,
    printf('TC%03d', dense_rank() OVER (ORDER BY first_of_crop_type)) AS id_tipo_cultivo,
    sup_plantada_ha,
    sup_cosechada_ha,
    produccion_tm,
    ventas_tm,
    nombre_provincia,
    region,
    tipo_cultivo AS nombre_tipo_cultivo
FROM seen
