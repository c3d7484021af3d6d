"""Numeric helpers: NaN handling, rounding rules and elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: str | Column) -> Column:
    """NaN readings become null so that every aggregate skips them."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


UNITS = 10**9  # readings are summed exactly as integers of 1e-9


def ratio_half_up(num: str, den: str, scale: int) -> Column:
    """Exact ratio of two non-negative counts, rounded half up, as a decimal.

    Integer arithmetic: floor((2 * num * 10^s + den) / (2 * den)) / 10^s, so no
    intermediate rounding can move a value onto or off a midpoint.
    """
    p = 10**scale
    q = F.expr(f"(CAST({num} AS BIGINT) * {2 * p} + CAST({den} AS BIGINT)) div (CAST({den} AS BIGINT) * 2)")
    return F.when(F.col(den) > 0, q.cast("decimal(20,0)") / F.lit(p))


def exact_units(c: Column) -> Column:
    """A reading as an exact integer count of 1e-9 units (for exact sums)."""
    return F.round(c * F.lit(float(UNITS))).cast("decimal(20,0)")


def mean_half_even(units_sum: str, n: str, scale: int) -> Column:
    """Exact mean sum / n of readings summed by exact_units, rounded half to even."""
    d = f"(CAST({n} AS DECIMAL(20,0)) * {10 ** (9 - scale)})"
    a = f"abs({units_sum})"
    q = f"({a} div {d})"
    r = f"({a} - {q} * {d})"
    up = f"(2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1))"
    mag = f"({q} + CASE WHEN {up} THEN 1 ELSE 0 END)"
    signed = f"(CASE WHEN {units_sum} < 0 THEN -{mag} ELSE {mag} END)"
    return F.when(F.col(n) > 0, F.expr(signed).cast("decimal(20,0)") / F.lit(10**scale))


def round_half_even(c: Column, scale: int) -> Column:
    """Float rounding half to even (banker's rounding)."""
    return F.bround(c, scale)


def fractional_days(start: Column, end: Column) -> Column:
    """Days from start to end with their fraction, microsecond exact."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(86_400_000_000.0)


def moments(value: Column) -> Column:
    """Aggregate: count, mean and squared deviations of the non-null values, for merging."""
    low = F.min(value)
    # Equal values have themselves as mean, free of the rounding of a sum.
    mean = F.when(low == F.max(value), low).otherwise(F.avg(value))
    n = F.count(value)
    return F.struct(n.cast("double").alias("n"), mean.alias("mean"), (F.var_pop(value) * n).alias("m2"))


def merged_stddev(parts: Column) -> Column:
    """Sample deviation of all values behind an array of `moments`; null under two values.

    Parts are merged by the difference of their means, so large steady values lose no digits.
    """

    def merge(acc: Column, part: Column) -> Column:
        n = acc["n"] + part["n"]
        delta = part["mean"] - acc["mean"]
        mean = acc["mean"] + delta * part["n"] / n
        return F.struct(
            n.alias("n"),
            mean.alias("mean"),
            (acc["m2"] + part["m2"] + delta * delta * acc["n"] * part["n"] / n).alias("m2"),
        )

    zero = F.struct(*(F.lit(0.0).alias(c) for c in ("n", "mean", "m2")))
    filled = F.sort_array(F.filter(parts, lambda p: p["n"] > 0))
    return F.aggregate(filled, zero, merge, lambda a: F.when(a["n"] > 1, F.sqrt(a["m2"] / (a["n"] - 1))))
