-- uses: ordered_export_rows
SELECT * EXCLUDE (row_no)
FROM ordered_export_rows
QUALIFY row_no = max(row_no) OVER (PARTITION BY id_exportacion)
