-- The least stored name of each country id.
SELECT coalesce(id_pais, 0) AS id_pais, min(coalesce(nullif(nombre_pais, ''), '0')) AS nombre_pais
FROM country_list
GROUP BY 1
