-- Export value by destination over all periods, in thousands of USD. A country id can be listed
-- twice or not at all, so names are reduced to one per id and joined after the sum.
WITH totals AS (
    SELECT id_pais, coalesce(sum(fob_usd_miles), 0) AS value
    FROM fact_exportaciones_pais
    GROUP BY id_pais
),
countries AS (
    SELECT id_pais, min(nombre_pais) AS nombre_pais FROM dim_pais GROUP BY id_pais
)
SELECT
    'FOB' AS series,
    concat(coalesce(nombre_pais, 'Sin nombre'), ' (', id_pais, ')') AS label,
    value
FROM totals
LEFT JOIN countries USING (id_pais)
