"""Incrementally maintain totals of current export records by country and period.

With doubles, adding and later retracting a huge value would lose the small ones to rounding. Each
measure is therefore summed as decimals, separately per magnitude band, so a retracted version
cancels out exactly. The published totals sum the few bands in each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mazorca.functions.numbers import sum_or_zero
from mazorca.incremental.merge import Change
from mazorca.sources.exports import VALUE, WEIGHT
from mazorca.storage.tables import Draft

TOTALS_TABLE = "export_totals"

_SUMS_TABLE = "_export_sums"
_GROUP_KEYS = ("id_pais", "id_periodo")

# A band spans 16 powers of two. Its unit must be a double, so it cannot be smaller than 2^-1074.
_BAND_EXPR = "int(greatest(floor(log2(abs(value)) / 16), -67))"
_BAND_UNIT_EXPR = "pow(2, 16 * band)"


def update_totals(draft: Draft, change: Change) -> None:
    """Update the totals after a merge by retracting old record versions and adding new ones."""
    deltas = _to_banded_deltas(change.after, sign=1).union(
        _to_banded_deltas(change.before, sign=-1)
    )
    if draft.has(_SUMS_TABLE):
        deltas = deltas.union(draft.read(_SUMS_TABLE))
    sums = deltas.groupBy(*_GROUP_KEYS, "measure", "band").agg(
        F.sum("units").alias("units")
    )
    draft.replace(_SUMS_TABLE, sums.filter("units != 0"))

    sum_exprs = (
        sum_or_zero(
            expr(f"if(measure = '{name}', double(units) * {_BAND_UNIT_EXPR}, NULL)")
        ).alias(name)
        for name in (WEIGHT, VALUE)
    )
    count_expr = expr("bigint(sum(if(measure = 'count', units, NULL))) AS n_exports")
    draft.replace(
        TOTALS_TABLE,
        draft.read(_SUMS_TABLE).groupBy(*_GROUP_KEYS).agg(count_expr, *sum_exprs),
    )


def _to_banded_deltas(versions: DataFrame, sign: int) -> DataFrame:
    stack_expr = f"stack(3, 'count', 1D, '{WEIGHT}', {WEIGHT}, '{VALUE}', {VALUE})"
    unpivoted = versions.selectExpr(
        *_GROUP_KEYS, f"{stack_expr} AS (measure, value)"
    ).filter("value != 0")
    units_expr = f"CAST({sign} * value / {_BAND_UNIT_EXPR} AS DECIMAL(38, 18)) AS units"
    return unpivoted.withColumn("band", expr(_BAND_EXPR)).selectExpr(
        *_GROUP_KEYS, "measure", "band", units_expr
    )
