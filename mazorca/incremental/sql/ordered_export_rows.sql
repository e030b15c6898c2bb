-- The typed export records that have an id, numbered in the order in which they replace each other.
-- uses: export_facts
SELECT
    * EXCLUDE (has_id),
    row_number() OVER (
        PARTITION BY id_exportacion
        ORDER BY
            received_at, fob_usd_miles NULLS FIRST, peso_t_miles NULLS FIRST,
            id_pais, id_periodo, sender_id
    ) AS row_no
FROM export_facts
WHERE has_id
