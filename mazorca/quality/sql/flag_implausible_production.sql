-- uses: read_production_reports
WITH verdicts AS (
    SELECT
        *,
        unnest([
            if(
                sup_plantada_ha < 0 OR sup_cosechada_ha < 0 OR produccion_tm < 0 OR ventas_tm < 0,
                'negative_measure', NULL),
            if(sup_cosechada_ha > sup_plantada_ha, 'harvested_above_planted', NULL),
            if(ventas_tm > produccion_tm, 'sold_above_produced', NULL),
            if(produccion_tm > 0 AND sup_cosechada_ha = 0, 'produced_without_harvest', NULL)
        ]) AS rule_name
    FROM read_production_reports
    WHERE provincia IS NOT NULL AND row_label IS NULL
)
SELECT file_id, line_no, rule_name, sup_plantada_ha, sup_cosechada_ha, produccion_tm, ventas_tm
FROM verdicts
WHERE rule_name IS NOT NULL
