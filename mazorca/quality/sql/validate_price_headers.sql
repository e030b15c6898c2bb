-- uses: price_lines, price_headers
WITH files AS (
    SELECT
        file_id,
        coalesce(header, []) AS names,
        ['anio', 'mes', 'semana', 'cacao_grado_1', 'cacao_grado_2', 'cacao_grado_3'] AS required,
        (SELECT count(*) FROM price_lines l WHERE l.file_id = f.file_id AND row_no > 1) n_data_lines
    FROM price_files AS f
    LEFT JOIN price_headers USING (file_id)
),
checked AS (
    SELECT
        *,
        [name FOR name IN required IF NOT list_contains(names, name)] AS missing,
        [name FOR name IN required IF len([cell FOR cell IN names IF cell = name]) > 1] AS repeated
    FROM files
)
SELECT
    file_id,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(repeated, ','), '') AS repeated_columns,
    len([cell FOR cell IN names IF NOT list_contains(required, cell)])::INT AS n_extra,
    n_data_lines,
    len(missing) + len(repeated) = 0 AND n_data_lines > 0 AS is_valid
FROM checked
