-- uses: export_version_history
WITH years AS (
    SELECT unnest(range(year(min(valid_from)), year(max(valid_from)) + 1))::INT AS as_of_year
    FROM export_version_history
),
cutoffs AS (SELECT as_of_year, make_date(as_of_year + 1, 1, 1) AS cutoff FROM years)
SELECT
    as_of_year,
    id_pais,
    count(*) AS n_exports,
    coalesce(sum(peso_t_miles), 0) AS peso_t_miles,
    coalesce(sum(fob_usd_miles), 0) AS fob_usd_miles
FROM export_version_history
JOIN cutoffs ON valid_from < cutoff AND coalesce(valid_to >= cutoff, true)
GROUP BY as_of_year, id_pais
