-- Headline figures of exports by destination.
WITH totals AS (
    SELECT
        CAST(count(*) AS DOUBLE) AS registros,
        CAST(count(DISTINCT nullif(id_pais, 0)) AS DOUBLE) AS destinos,
        coalesce(sum(peso_t_miles), 0) AS peso,
        coalesce(sum(fob_usd_miles), 0) AS fob
    FROM fact_exportaciones_pais
)
SELECT 'Total' AS series, label, value
FROM totals UNPIVOT (value FOR label IN (registros, destinos, peso, fob))
