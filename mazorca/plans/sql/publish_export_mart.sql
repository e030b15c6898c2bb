-- uses: load_countries_star, period_calendar
SELECT
    coalesce(anio, 0) AS anio,
    count(*) AS n_rows,
    count(*) - count(nombre_pais) AS n_unnamed,
    count(DISTINCT id_pais) AS n_countries,
    count(DISTINCT month_start) AS n_months,
    coalesce(sum(peso_t_miles), 0) AS peso_t_miles,
    coalesce(sum(fob_usd_miles), 0) AS fob_usd_miles
FROM load_countries_star
LEFT JOIN period_calendar USING (id_periodo)
GROUP BY 1
