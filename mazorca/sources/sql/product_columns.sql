-- The flattened name of every column of the product files but the first.
-- uses: product_lines
WITH headers AS (
    SELECT
        file_id,
        years.cells AS year_cells,
        metrics.cells AS metric_cells,
        unnest(generate_series(2, least(len(years.cells), len(metrics.cells)))) AS column_no
    FROM product_lines AS years
    JOIN product_lines AS metrics USING (file_id)
    WHERE years.row_no = 1 AND metrics.row_no = 2
)
SELECT
    file_id,
    column_no::INT AS column_no,
    regexp_replace(
        replace(year_cells[column_no] || '_' || metric_cells[column_no], ' ', '_'), '[()]', '', 'g'
    ) AS column_name
FROM headers
