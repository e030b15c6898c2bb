-- uses: read_production_reports, export_facts, period_calendar, product_facts, upsert_weekly_prices
WITH production AS (
    SELECT anio, sum(produccion_tm) AS produced_tm, sum(ventas_tm) AS sold_tm
    FROM read_production_reports
    WHERE provincia IS NOT NULL AND row_label IS NULL AND anio IS NOT NULL
    GROUP BY anio
),
countries AS (
    SELECT anio, sum(peso_t_miles) AS country_exports_t
    FROM export_facts
    JOIN period_calendar USING (id_periodo)
    GROUP BY anio
),
products AS (
    SELECT anio, sum(peso_toneladas) AS product_exports_t
    FROM product_facts
    WHERE categoria = 'Cacao'
    GROUP BY anio
),
prices AS (
    SELECT anio, avg(valor_fob) AS mean_price
    FROM upsert_weekly_prices
    WHERE id_grado = 1
    GROUP BY anio
)
SELECT
    *,
    country_exports_t / nullif(produced_tm, 0) AS export_share,
    product_exports_t / nullif(country_exports_t, 0) AS product_to_country
FROM production
FULL JOIN countries USING (anio)
FULL JOIN products USING (anio)
FULL JOIN prices USING (anio)
