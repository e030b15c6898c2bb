-- The export facts with both measures above zero, and their value per tonne.
-- uses: export_facts
SELECT *, fob_usd_miles / peso_t_miles AS unit_value
FROM export_facts
WHERE peso_t_miles > 0 AND fob_usd_miles > 0
