"""Weekly market price index, adjusted for changes in which senders quote.

Log price is modelled as a week effect plus a sender effect and fitted by least squares. Eliminating
the sender effects leaves one equation per week, solved with matrix-free conjugate gradient. Each
iteration makes one pass over the senders and collects one value per week to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    from_json,
    inline,
    lit,
    ln,
)

from mazorca.operators.columns import create_literal_table
from mazorca.scratch import stage, staging_scope
from mazorca.sources.landing import Source
from mazorca.sources.price_sheets import read_top_grade_quotes

# Convergence threshold for each week's mean residual, on the log scale.
TOLERANCE = 1e-11


def fit_market_index(quotes: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Return the quote count, geometric mean price and fitted ``market_price`` for each week.

    ``quotes`` must have at most one price per sender and week. Sender effects average zero within
    each connected component of the sender-week graph. Raises ``ArithmeticError`` if the fit does
    not converge within ``max_steps`` iterations; the default scales with the number of weeks.
    """
    with staging_scope(quotes.sparkSession):
        quote_sql = "struct(int(floor(unix_date(week_start) / 7)) week, week_start, ln(valor_fob) y)"
        senders = stage(
            quotes.groupBy("sender_id").agg(
                expr(f"sort_array(collect_list({quote_sql})) AS quotes"),
                avg(ln("valor_fob")).alias("sender_mean"),
                expr("1 / count(*) AS part"),
            )
        )
        weekly_stats = (
            senders.select("sender_mean", "part", inline("quotes"))
            .groupBy("week", "week_start")
            .agg(
                count("*").alias("n_senders"),
                exp(avg("y")).alias("raw_price"),
                expr("sum(y - sender_mean) AS excess"),
                F.sum("part").alias("parts"),
                expr("sum(sender_mean * part) / sum(part) AS level"),
            )
            .toArrow()
            .sort_by("week")
        )
        weeks, dates, n_senders, raw_price, rhs, weights, level = map(
            np.asarray, weekly_stats.columns
        )
        # Group senders that quote in the same weeks, as they contribute identical coefficients.
        patterns = stage(senders.groupBy(col("quotes.week").alias("weeks")).count())

        def matvec(effects: np.ndarray) -> np.ndarray:
            return n_senders * effects - _sum_sender_means_by_week(
                patterns, weeks, effects
            )

        # The solution is unique only up to a constant per connected component. Its sender effects
        # average zero if `weights @ effects` equals `weights @ level`, which each step preserves.
        step_limit = 100 + 5 * len(dates) if max_steps is None else max_steps
        effects = _solve_conjugate_gradient(
            matvec, rhs, level, weights, TOLERANCE * n_senders, step_limit
        )
    return create_literal_table(
        quotes.sparkSession,
        zip(
            *(c.tolist() for c in (dates, n_senders, raw_price, np.exp(effects))),
            strict=True,
        ),
        "week_start date, n_senders bigint, raw_price double, market_price double",
    )


def market_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly grade 1 market price, adjusted for which senders quoted each week."""
    return fit_market_index(read_top_grade_quotes(spark, source))


def _sum_sender_means_by_week(
    patterns: DataFrame, weeks: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Average ``values`` over each sender's quoted weeks, then sum those means by week."""
    dense_values = np.zeros(weeks[-1] - weeks[0] + 1)
    dense_values[weeks - weeks[0]] = values
    lookup = from_json(lit(json.dumps(dense_values.tolist())), "array<double>")
    total = aggregate(
        "weeks", lit(0.0), lambda acc, week: acc + lookup[week - int(weeks[0])]
    )
    means = patterns.withColumn("mean", total * expr("count / size(weeks)"))
    sums = (
        means.select("mean", explode("weeks").alias("week")).groupBy("week").sum("mean")
    )
    return sums.toArrow().sort_by("week")[1].to_numpy()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    initial_guess: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradient with a diagonal preconditioner."""
    if not len(initial_guess):
        return initial_guess
    solution = initial_guess
    residual = rhs - matvec(initial_guess)
    direction = residual / preconditioner
    rho = residual @ (residual / preconditioner)
    for _ in range(max_steps):
        if (np.abs(residual) <= tolerance).all():
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        rho, previous_rho = residual @ (residual / preconditioner), rho
        direction = residual / preconditioner + rho / previous_rho * direction
    raise ArithmeticError(f"the market index has not converged in {max_steps} steps")
