"""Sum numbers of any magnitude exactly, using their decimal representation.

No decimal type holds both 1e300 and 1e-300, so each number is split into 18-digit limbs, as in
arbitrary-precision arithmetic, and each limb is summed in its own column. The first limb starts at
the least significant digit in the data, so typical data needs only one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, expr, format_string, length, when

from mazorca.scratch import stage

_DIGITS_PER_LIMB = 18


def split_into_limbs(df: DataFrame, value_col: str) -> tuple[DataFrame, dict[int, str]]:
    """Stage ``df`` and replace the non-negative ``value_col`` with one column per limb in use.

    Also returns the column names by limb index. Each index is worth 10^18 times the previous one.
    """
    parsed = df.withColumn("_text", _to_decimal_string(col(value_col))).selectExpr(
        "*",
        "substring_index(_text, 'E', 1) AS _mantissa",
        "bigint(replace(_mantissa, '.')) AS _digits",
        """if(_text = _mantissa, 0, int(substring_index(_text, 'E', -1)))
           - length(split_part(_mantissa, '.', 2)) AS _exponent""",
    )
    other_cols = [f"`{name}`" for name in df.columns if name != value_col]
    observation = Observation()
    metrics = (
        collect_set("_exponent"),
        collect_set(expr("_exponent + length(_digits) - 1")),
    )
    staged = stage(
        parsed.selectExpr(*other_cols, "_digits", "_exponent").observe(
            observation, *metrics
        )
    )
    exponents = {
        exponent for values in observation.get.values() for exponent in values
    } or {0}
    min_exponent = min(exponents)
    limb_indices = sorted(
        {(exponent - min_exponent) // _DIGITS_PER_LIMB for exponent in exponents}
    )

    multiplier = f"bigint(pow(10, (_exponent - {min_exponent}) % {_DIGITS_PER_LIMB}))"
    divisor = f"({10**_DIGITS_PER_LIMB} div {multiplier})"
    limb_cols = {index: f"{value_col}_{index}" for index in limb_indices}
    limb_exprs = (
        f"""CAST(CASE {index} - (_exponent - {min_exponent}) div {_DIGITS_PER_LIMB}
                WHEN 0 THEN _digits % {divisor} * {multiplier}
                WHEN 1 THEN _digits div {divisor}
                ELSE 0 END AS DECIMAL(38, 0)) AS `{name}`"""
        for index, name in limb_cols.items()
    )
    return staged.selectExpr(*other_cols, *limb_exprs), limb_cols


def non_negative_sql(limbs: Mapping[int, str]) -> str:
    """Return a SQL predicate for whether limbs of any magnitude and sign add up to a value >= 0."""
    if len(limbs) == 1:
        return f"({limbs[0]} >= 0)"
    base = 10**_DIGITS_PER_LIMB
    ordered_limbs = ", ".join(
        limbs.get(index, "0") for index in range(min(limbs), max(limbs) + 1)
    )
    # Carry propagation leaves each limb in [0, base), so the final carry determines the sign.
    carry_sql = (
        f"(carry, limb) -> (limb + carry - pmod(limb + carry, {base})) div {base}"
    )
    return f"(aggregate(array({ordered_limbs}), 0L, {carry_sql}) >= 0)"


def _to_decimal_string(value: Column) -> Column:
    # Before version 19, Java formats some doubles with more digits than they were parsed from.
    default_str = value.cast("string")
    rounded_str = format_string("%.14E", value.cast("double"))
    has_extra_digits = (length(default_str) > 16) & (
        rounded_str.try_cast("double") == value
    )
    return when(has_extra_digits, rounded_str).otherwise(default_str)
