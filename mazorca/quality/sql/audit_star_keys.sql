-- uses: warehouse_tables, warehouse_keys
WITH declared AS (
    SELECT table_name, column_name, 'primary' AS key_kind, NULL AS dimension FROM warehouse_tables
    UNION ALL
    SELECT fact.table_name, dim.column_name, 'foreign', dim.table_name
    FROM warehouse_tables AS fact
    JOIN warehouse_tables AS dim USING (job)
    WHERE fact.table_name LIKE 'fact%' AND dim.table_name LIKE 'dim%'
),
counted AS (
    SELECT table_name, column_name, key_value, count(*) AS n FROM warehouse_keys GROUP BY ALL
),
judged AS (
    SELECT
        declared.*,
        own.key_value,
        own.n,
        own.key_value IS NOT NULL
            AND if(key_kind = 'primary', own.n > 1, target.n IS NULL) AS is_bad
    FROM declared
    LEFT JOIN counted AS own USING (table_name, column_name)
    LEFT JOIN counted AS target
        ON target.table_name = dimension AND target.key_value = own.key_value
)
SELECT
    table_name,
    column_name,
    key_kind,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (key_value IS NULL), 0)::BIGINT AS n_null,
    count(*) FILTER (is_bad) AS n_bad_values,
    coalesce(sum(n) FILTER (is_bad), 0)::BIGINT AS n_bad_rows
FROM judged
GROUP BY ALL
