-- uses: read_price_files, iso_weeks, month_names
SELECT
    file_id, line_no, sender_id, week_start, mes, month_no,
    month(week_start + 3)::INT AS expected_month_no
FROM read_price_files AS line
JOIN price_files USING (file_id)
JOIN iso_weeks AS w ON w.anio = whole_number(line.anio) AND w.semana = whole_number(line.semana)
LEFT JOIN month_names ON month_name = lower(trimmed(mes))
WHERE month_no IS NULL OR month_no NOT IN (month(week_start), month(week_start + 6))
