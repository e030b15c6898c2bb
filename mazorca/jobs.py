"""Registry of jobs runnable by name. Each takes a session and a source and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from mazorca.incremental import exports as incremental_exports
from mazorca.incremental import prices as incremental_prices
from mazorca.incremental import products as incremental_products
from mazorca.incremental import stars as incremental_stars
from mazorca.models import (
    market_index,
    price_forecast,
    product_categories,
    production_estimates,
    sender_segments,
    trade_matrix,
    volume_forecast,
)
from mazorca.plans import calendar, consolidation, publishing, warehouse
from mazorca.quality import exports as export_checks
from mazorca.quality import files as file_checks
from mazorca.quality import keys, product_names, sampling
from mazorca.quality import production as production_checks
from mazorca.reports import (
    across_stars,
    dashboards,
    destinations,
    prices,
    production,
    products,
    routes,
    sketches,
)
from mazorca.sources import encodings, price_sheets, product_sheets, production_reports
from mazorca.streaming import exports as export_streams
from mazorca.streaming import sheets as sheet_streams

_ALL_JOBS = (
    encodings.detect_file_encodings,
    price_sheets.read_price_files,
    product_sheets.read_product_files,
    production_reports.read_production_reports,
    calendar.period_calendar,
    consolidation.consolidate_product_exports,
    publishing.publish_export_mart,
    publishing.publish_product_crosstab,
    warehouse.load_warehouse,
    warehouse.load_products_star,
    warehouse.load_countries_star,
    warehouse.load_prices_star,
    warehouse.load_production_star,
    export_checks.quarantine_export_rows,
    export_checks.sender_fault_rates,
    export_checks.profile_export_columns,
    export_checks.parse_locale_numbers,
    export_checks.detect_unit_shifts,
    export_checks.flag_unit_value_outliers,
    export_checks.delivery_lateness,
    file_checks.validate_price_headers,
    file_checks.find_misdated_prices,
    file_checks.validate_product_files,
    file_checks.find_resent_files,
    keys.audit_star_keys,
    product_names.cluster_product_names,
    production_checks.account_production_lines,
    production_checks.reconcile_production_totals,
    production_checks.flag_implausible_production,
    sampling.sample_exports_for_audit,
    incremental_exports.append_export_facts,
    incremental_exports.upsert_export_facts,
    incremental_exports.maintain_export_totals,
    incremental_exports.export_version_history,
    incremental_exports.export_totals_as_of,
    incremental_exports.diff_export_snapshots,
    incremental_exports.export_revisions,
    incremental_prices.upsert_weekly_prices,
    incremental_prices.replace_price_years,
    incremental_products.extend_product_dimension,
    incremental_stars.extend_warehouse,
    across_stars.realised_vs_quoted_prices,
    across_stars.value_exports_at_last_quote,
    across_stars.yearly_supply_balance,
    across_stars.price_volume_correlation,
    dashboards.refresh_report_tables,
    dashboards.refresh_saved_dashboards,
    destinations.top_destinations,
    destinations.export_monthly_trend,
    destinations.export_cube,
    destinations.unit_value_percentiles,
    destinations.export_seasonality,
    prices.monthly_prices,
    prices.price_moving_stats,
    prices.price_drawdowns,
    prices.find_price_gaps,
    prices.grade_premiums,
    prices.smooth_weekly_prices,
    production.production_by_region,
    production.province_yields,
    products.exports_by_category,
    products.top_products,
    products.product_growth,
    products.product_pareto_classes,
    routes.destination_concentration,
    routes.trade_spells,
    routes.export_price_index,
    sketches.approx_distinct_exports,
    sketches.approx_unit_value_percentiles,
    sketches.approx_frequent_products,
    export_streams.stream_export_totals,
    export_streams.stream_distinct_exports,
    export_streams.stream_arrival_windows,
    export_streams.stream_delivery_sessions,
    sheet_streams.stream_latest_prices,
    sheet_streams.stream_product_star,
    market_index.market_price_index,
    price_forecast.forecast_weekly_prices,
    product_categories.learn_product_categories,
    production_estimates.impute_missing_production,
    sender_segments.segment_senders,
    trade_matrix.balance_trade_matrix,
    volume_forecast.forecast_destination_volumes,
)

JOBS_BY_NAME: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _ALL_JOBS
}
