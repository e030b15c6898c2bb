-- uses: product_lines, product_columns
SELECT file_id, line_no, column_no, producto, column_name, nullif(cells[column_no], '') AS cell_text
FROM product_lines
JOIN product_columns USING (file_id)
WHERE row_no > 2
