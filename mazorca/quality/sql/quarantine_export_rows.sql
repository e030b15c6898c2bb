WITH judged AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(id_exportacion IS NOT NULL, NULL, 'no_id'),
            if(id_pais IN (SELECT id_pais FROM country_list), NULL, 'unknown_country'),
            if(id_periodo IN (SELECT id_periodo FROM period_list), NULL, 'unknown_period'),
            if(plain_number(peso) >= 0, NULL, 'bad_peso'),
            if(plain_number(fob) >= 0, NULL, 'bad_fob')
        ) AS reasons
    FROM export_rows
)
SELECT * FROM judged WHERE reasons <> ''
