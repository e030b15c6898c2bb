WITH names AS (
    SELECT unnest(['id_exportacion', 'id_pais', 'id_periodo', 'peso', 'fob']) AS column_name
),
cells AS (
    SELECT
        unnest(['id_exportacion', 'id_pais', 'id_periodo', 'peso', 'fob']) AS column_name,
        unnest([id_exportacion::TEXT, id_pais::TEXT, id_periodo::TEXT, peso, fob]) AS cell
    FROM export_rows
),
counted AS (
    SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null,
    count(cell) AS n_distinct,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    max(length(cell))::INT AS max_length
FROM names
LEFT JOIN counted USING (column_name)
GROUP BY column_name
