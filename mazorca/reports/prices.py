"""Reports on weekly prices. Each sender and grade forms a series of at most one quote per week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    greatest,
    lag,
    least,
    ln,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
)

from mazorca.functions.dates import month_number
from mazorca.operators.quantiles import exact_medians
from mazorca.plans.stars import build_price_facts
from mazorca.scratch import stage
from mazorca.sources.landing import Source, read_input
from mazorca.sources.price_sheets import (
    GRADE_COLUMNS,
    resolve_weekly_offers,
    read_quotes,
)

SERIES = ("sender_id", "id_grado")

# Chunk size for smoothing: about the square root of the maximum series length in weeks.
_STRETCH = 100


def monthly_price_summary(facts: DataFrame) -> DataFrame:
    """Aggregate denormalized facts into mean, minimum and maximum price by month and grade.

    The load stores a blank cell as 0, so only positive values count as prices.
    """
    price = expr("if(valor_fob > 0, valor_fob, NULL)")
    facts_with_month = facts.withColumn("month_no", month_number("mes"))
    return facts_with_month.groupBy("anio", "month_no", "id_grado", "nombre_grado").agg(
        count("*").alias("n_facts"),
        count(price).alias("n_prices"),
        avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def monthly_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, minimum and maximum price of each grade by calendar month."""
    return monthly_price_summary(
        build_price_facts(read_input(spark, source, "price_files"))
    )


def price_moving_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return each quote with its weekly change, 4- and 13-week moving averages and 52-week range.

    Windows use date ranges, so a missing week leaves fewer rows instead of adding an older quote.
    """
    window_13w = _trailing_weeks_window(13)
    window_52w = _trailing_weeks_window(52)
    return read_quotes(spark, source).select(
        *SERIES,
        "week_start",
        "valor_fob",
        _week_over_week_ratio().alias("weekly_factor"),
        avg("valor_fob").over(_trailing_weeks_window(4)).alias("mean_4w"),
        avg("valor_fob").over(window_13w).alias("mean_13w"),
        count("*").over(window_13w).alias("n_13w"),
        F.min("valor_fob").over(window_52w).alias("low_52w"),
        F.max("valor_fob").over(window_52w).alias("high_52w"),
    )


def price_drawdowns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the maximum drawdown and the volatility of weekly log returns for each series."""
    running_window = _series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Break ties for the peak price by taking the earliest week.
    peak = F.max(
        expr("struct(valor_fob, -unix_date(week_start) AS earliness, week_start)")
    )
    drawdowns = (
        read_quotes(spark, source)
        .withColumns(
            {
                "peak": peak.over(running_window),
                "weekly_factor": _week_over_week_ratio(),
            }
        )
        .withColumn("level", expr("valor_fob / peak.valor_fob"))
    )
    series_stats = drawdowns.groupBy(*SERIES).agg(
        count("*").alias("n_quotes"),
        F.min("level").alias("lowest_level"),
        expr(
            "min(struct(round(level, 12), week_start, peak.week_start AS peak_week)) AS trough"
        ),
        stddev_samp(ln("weekly_factor")).alias("volatility"),
    )
    return series_stats.selectExpr(
        *SERIES,
        "n_quotes",
        "lowest_level",
        "trough.peak_week",
        "trough.week_start AS trough_week",
        "volatility",
    )


def find_price_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find ranges of consecutive weeks within a series for which no file has a valid price."""
    quotes = read_quotes(spark, source).withColumns(
        {
            "week_before": lag("week_start").over(_series_window()),
            "price_before": lag("valor_fob").over(_series_window()),
        }
    )
    return quotes.filter("datediff(week_start, week_before) > 7").selectExpr(
        *SERIES,
        "date_add(week_before, 7) AS gap_start",
        "date_sub(week_start, 7) AS gap_end",
        "int(datediff(week_start, week_before) div 7) - 1 AS n_weeks",
        "price_before",
        "valor_fob AS price_after",
    )


def grade_premiums(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the weekly median premium of grade 1 over grades 2 and 3.

    Only senders quoting all three grades are included. ``n_inverted`` counts the senders who
    price a lower grade above a better one.
    """
    offers = resolve_weekly_offers(read_input(spark, source, "price_files")).dropna(
        subset=GRADE_COLUMNS
    )
    grade_1, grade_2, grade_3 = (f"{name}.valor_fob" for name in GRADE_COLUMNS)
    ratios = stage(
        offers.selectExpr(
            "week_start",
            f"{grade_1} / {grade_2} AS over_2",
            f"{grade_1} / {grade_3} AS over_3",
            f"{grade_1} < {grade_2} OR {grade_2} < {grade_3} AS is_inverted",
        )
    )
    counts = ratios.groupBy("week_start").agg(
        count("*").alias("n_senders"), count_if("is_inverted").alias("n_inverted")
    )
    premiums = {"premium_over_2": "over_2", "premium_over_3": "over_3"}
    weekly = counts.join(exact_medians(ratios, ["week_start"], premiums), "week_start")
    return weekly.select("week_start", "n_senders", *premiums, "n_inverted")


def smooth_weekly_prices(
    spark: SparkSession, source: Source, weight: float = 0.3, max_step: float = 2.0
) -> DataFrame:
    """Exponentially smooth and gap-fill each series, clipping outliers such as data entry errors.

    Each quote is clipped to within a factor of ``max_step`` of the previous smoothed price, and
    ``weight`` is the smoothing factor. Clipping makes the recurrence sequential, so it is computed
    as a fold over one array per series, whose length is bounded by the calendar. The smoothed
    price is forward-filled over missing weeks.
    """
    series = (
        read_quotes(spark, source)
        .groupBy(*SERIES)
        .agg(
            sort_array(collect_list(struct("week_start", "valor_fob"))).alias("quotes")
        )
    )

    def append_smoothed_price(acc: Column, price: Column) -> Column:
        previous = element_at(acc, -1)
        clipped = least(greatest(price, previous / max_step), previous * max_step)
        return concat(acc, array(clipped * weight + previous * (1 - weight)))

    def append_smoothed_chunk(acc: Column, start: Column) -> Column:
        # Appending to an array copies it, so append to the full series only once per chunk.
        prices = F.slice("quotes", start, _STRETCH)["valor_fob"]
        chunk = aggregate(prices, F.slice(acc, -1, 1), append_smoothed_price)
        return concat(acc, F.slice(chunk, 2, _STRETCH))

    chunk_starts = expr(f"sequence(2, size(quotes) + 1, {_STRETCH})")
    smoothed = aggregate(
        chunk_starts, expr("array(quotes[0].valor_fob)"), append_smoothed_chunk
    )
    smoothed_quotes = series.withColumn("smoothed", smoothed).selectExpr(
        *SERIES,
        """inline_outer(arrays_zip(
               quotes.week_start, quotes.valor_fob, smoothed,
               slice(quotes.week_start, 2, size(quotes))
           )) AS (quoted_week, price, smoothed_price, next_week)""",
    )
    gap_filled = smoothed_quotes.selectExpr(
        "*",
        "explode(sequence(0, coalesce(datediff(next_week, quoted_week) - 7, 0), 7)) AS days_on",
    )
    return gap_filled.selectExpr(
        *SERIES,
        "date_add(quoted_week, days_on) AS week_start",
        "if(days_on = 0, price, NULL) AS valor_fob",
        "smoothed_price",
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES).orderBy(unix_date("week_start"))


def _trailing_weeks_window(n_weeks: int) -> WindowSpec:
    return _series_window().rangeBetween(-7 * (n_weeks - 1), Window.currentRow)


def _week_over_week_ratio() -> Column:
    return col("valor_fob") / F.max("valor_fob").over(
        _series_window().rangeBetween(-7, -7)
    )
