-- uses: ordered_export_rows, upsert_export_facts
WITH records AS (
    SELECT
        old.id_periodo AS old_period,
        new.id_periodo AS new_period,
        old.fob_usd_miles AS old_fob,
        new.fob_usd_miles AS new_fob,
        old.id_pais <> new.id_pais
            OR old.peso_t_miles IS DISTINCT FROM new.peso_t_miles
            OR old_fob IS DISTINCT FROM new_fob AS changed
    FROM ordered_export_rows AS old
    JOIN upsert_export_facts AS new USING (id_exportacion)
    WHERE row_no = 1
),
as_first_reported AS (
    SELECT
        old_period AS id_periodo,
        count(*) FILTER (old_period <> new_period) AS n_out,
        sum(old_fob) AS old_total
    FROM records
    GROUP BY 1
),
as_current AS (
    SELECT
        new_period AS id_periodo,
        count(*) AS n,
        count(*) FILTER (old_period = new_period AND changed) AS n_changed,
        count(*) FILTER (old_period <> new_period) AS n_in,
        sum(new_fob) AS new_total
    FROM records
    GROUP BY 1
)
SELECT
    id_periodo,
    coalesce(n, 0) AS n_exports,
    coalesce(n_changed, 0) AS n_corrected,
    coalesce(n_in, 0) AS n_moved_in,
    coalesce(n_out, 0) AS n_moved_out,
    coalesce(old_total, 0) AS first_fob,
    coalesce(new_total, 0) AS current_fob,
    current_fob / nullif(first_fob, 0) AS revision_factor
FROM as_first_reported
FULL JOIN as_current USING (id_periodo)
