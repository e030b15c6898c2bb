-- uses: exports_by_category, top_destinations, monthly_prices, production_by_region
SELECT
    'exports_by_category' AS report,
    count(*) AS n_rows,
    coalesce(sum(valor_fob_miles_usd), 0) AS control_total
FROM exports_by_category
UNION ALL SELECT 'top_destinations', count(*), coalesce(sum(fob_usd_miles), 0) FROM top_destinations
UNION ALL SELECT 'monthly_prices', count(*), coalesce(sum(avg_price), 0) FROM monthly_prices
UNION ALL
SELECT 'production_by_region', count(*), coalesce(sum(produccion_tm), 0) FROM production_by_region
