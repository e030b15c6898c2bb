-- uses: month_names
SELECT
    id_periodo,
    make_date(anio, month_no, 1) AS month_start,
    anio,
    quarter(month_start)::INT AS quarter_no,
    month_no
FROM period_list
JOIN month_names ON month_name = lower(trimmed(mes))
WHERE id_periodo <> 0 AND anio BETWEEN 1900 AND 2100
QUALIFY row_number() OVER (PARTITION BY id_periodo ORDER BY anio, month_no) = 1
