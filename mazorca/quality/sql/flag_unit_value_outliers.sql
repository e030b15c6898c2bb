-- uses: unit_values
WITH quartiles AS (
    SELECT id_periodo, quantile_cont(unit_value, 0.25) AS q1, quantile_cont(unit_value, 0.75) AS q3
    FROM unit_values
    GROUP BY id_periodo
)
SELECT
    id_exportacion, id_pais, id_periodo, sender_id, unit_value, q1, q3,
    if(unit_value < q1, 'low', 'high') AS side
FROM unit_values
JOIN quartiles USING (id_periodo)
WHERE unit_value NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
