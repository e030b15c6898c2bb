-- uses: read_production_reports
WITH details AS (
    SELECT file_id, lower(trimmed(region)) region, lower(trimmed(tipo_cultivo)) crop, produccion_tm
    FROM read_production_reports
    WHERE provincia IS NOT NULL AND row_label IS NULL
),
printed AS (
    SELECT
        file_id, line_no, trimmed(row_label) AS total_label,
        lower(trimmed(tipo_cultivo)) AS crop, produccion_tm AS printed_tm
    FROM read_production_reports
    WHERE row_label IS NOT NULL AND produccion_tm IS NOT NULL
)
SELECT
    printed.file_id,
    line_no,
    total_label,
    printed_tm,
    count(produccion_tm) AS n_details,
    coalesce(sum(produccion_tm), 0) AS detail_tm,
    abs(printed_tm - detail_tm) < 0.005 AS agrees
FROM printed
LEFT JOIN details
    ON details.file_id = printed.file_id
    AND lower(total_label) IN ('total', details.region)
    AND (printed.crop IS NULL OR printed.crop = details.crop)
GROUP BY 1, 2, 3, 4
