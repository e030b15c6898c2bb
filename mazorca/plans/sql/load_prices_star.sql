-- uses: read_price_files
WITH filled AS (
    SELECT
        file_id,
        line_no,
        coalesce(anio, '0') AS year_text,
        coalesce(mes, '0') AS mes,
        coalesce(semana, '0') AS week_text,
        unnest([1, 2, 3]) AS id_grado,
        unnest([
            coalesce(cell, '0') FOR cell IN [cacao_grado_1, cacao_grado_2, cacao_grado_3]
        ]) AS price
    FROM read_price_files
),
numbered AS (
    SELECT
        *,
        whole_number(year_text) AS anio,
        row_number() OVER (ORDER BY file_id, line_no, id_grado) AS id_precio
    FROM filled
),
seen AS (
    SELECT *, min(id_precio) OVER (PARTITION BY anio, mes) AS first_fact FROM numbered
)
SELECT
    id_precio,
    (dense_rank() OVER (ORDER BY first_fact))::INT AS id_periodo_precio,
    id_grado,
    whole_number(week_text) AS semana,
    plain_number(price) AS valor_fob,
    anio,
    mes,
    'Cacao_Grado_' || id_grado AS nombre_grado
FROM seen
