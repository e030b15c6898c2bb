-- uses: price_lines, price_headers
SELECT
    file_id,
    line_no,
    nullif(cells[list_position(header, 'anio')], '') AS anio,
    nullif(cells[list_position(header, 'mes')], '') AS mes,
    nullif(cells[list_position(header, 'semana')], '') AS semana,
    nullif(cells[list_position(header, 'cacao_grado_1')], '') AS cacao_grado_1,
    nullif(cells[list_position(header, 'cacao_grado_2')], '') AS cacao_grado_2,
    nullif(cells[list_position(header, 'cacao_grado_3')], '') AS cacao_grado_3
FROM price_lines
JOIN price_headers USING (file_id)
WHERE row_no > 1
