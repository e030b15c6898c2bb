-- uses: warehouse_tables, warehouse_keys
SELECT job, table_name, count(key_value) AS n_rows
FROM warehouse_tables
LEFT JOIN warehouse_keys USING (table_name, column_name)
GROUP BY ALL
