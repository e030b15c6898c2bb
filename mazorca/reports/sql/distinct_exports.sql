-- The exact figures that the sketches of export ids estimate.
-- uses: export_facts
SELECT id_pais, id_periodo, count(*) AS n_rows, count(DISTINCT id_exportacion) AS n_exports
FROM export_facts
WHERE has_id
GROUP BY CUBE (id_pais, id_periodo)
