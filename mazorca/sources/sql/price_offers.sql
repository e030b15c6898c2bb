-- Every valid price of every file: above zero, and for a week that its year has.
-- uses: read_price_files, iso_weeks
WITH cells AS (
    SELECT
        file_id,
        line_no,
        whole_number(anio) AS anio,
        whole_number(semana) AS semana,
        unnest([1, 2, 3]) AS id_grado,
        unnest([cacao_grado_1, cacao_grado_2, cacao_grado_3]) AS price
    FROM read_price_files
)
SELECT
    sender_id, id_grado, week_start, anio, semana, plain_number(price) AS valor_fob,
    file_id, line_no, received_at
FROM cells
JOIN iso_weeks USING (anio, semana)
JOIN price_files USING (file_id)
WHERE valor_fob > 0
