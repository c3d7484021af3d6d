"""Whole-table statistics that stay distributed.

- exact_quantile: exact order statistics by repeated histogram narrowing. Every round
  is one aggregate returning at most `bins` rows; only the final slice, bounded by
  `collect_limit` values, reaches the driver. Spark's exact `percentile` would instead
  merge a map of every distinct value into one task.
- standardize: z-scores from one global aggregate; its two numbers per column are
  folded into the projection as literals.
- average_rank: rank of a score with few distinct values (a rounded 0-100 score has
  at most 1,001) through a histogram and a broadcast of that bounded histogram.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(values: DataFrame, k: int, bins: int = 2048, collect_limit: int = 4096) -> float:
    """Value of 0-based rank k in column `v` (non-null, non-NaN), exactly."""
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi, below = stats["lo"], stats["hi"], 0
    while True:
        if lo == hi:
            return float(lo)
        rng = values.where((F.col("v") >= lo) & (F.col("v") <= hi))
        if rng.count() <= collect_limit:
            vals = sorted(r["v"] for r in rng.collect())
            return float(vals[k - below])
        width = (hi - lo) / bins
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        hist = (
            rng.groupBy(b.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx"))
            .orderBy("b")
            .collect()
        )
        acc = below
        for row in hist:
            if acc + row["n"] > k:
                lo, hi, below = row["mn"], row["mx"], acc
                break
            acc += row["n"]
        else:
            raise RuntimeError("rank outside the data")


def exact_quantile(
    df: DataFrame, col: str | Column, q: float, *, bins: int = 2048, collect_limit: int = 4096
) -> float | None:
    """Linearly interpolated q-quantile of the non-null values (numpy 'linear')."""
    c = F.col(col) if isinstance(col, str) else col
    values = df.select(c.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return None
    pos = q * (n - 1)
    k_lo, k_hi = math.floor(pos), math.ceil(pos)
    v_lo = kth_smallest(values, k_lo, bins, collect_limit)
    if k_hi == k_lo:
        return v_lo
    not_above = values.where(F.col("v") <= v_lo).count()
    if not_above > k_hi:
        v_hi = v_lo
    else:
        v_hi = float(values.where(F.col("v") > v_lo).agg(F.min("v")).first()[0])
    return v_lo + (v_hi - v_lo) * (pos - k_lo)


def standardize(
    df: DataFrame, columns: Sequence[str], key: str = "door_id", prefix: str = "z_"
) -> DataFrame:
    """z = (x - mean) / population deviation over non-null values; null or zero deviation -> 0."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"_m_{c}"), F.stddev_pop(v).alias(f"_s_{c}")]
    params = df.agg(*aggs).first()
    out = [F.col(key)]
    for c in columns:
        v = F.col(c).cast("double")
        m, s = params[f"_m_{c}"], params[f"_s_{c}"]
        if m is None or s is None or s == 0:
            z = F.lit(0.0)
        else:
            z = F.when(v.isNull(), F.lit(0.0)).otherwise((v - F.lit(m)) / F.lit(s))
        out.append(z.alias(f"{prefix}{c}"))
    return df.select(*out)


def minmax_score(df: DataFrame, col: str, scale: float = 100.0, places: int = 1) -> Column:
    """Expression for 100 * (x - min) / (max - min) over `df`, rounded half to even;
    a zero range scores 0 for every row."""
    mm = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = mm["lo"], mm["hi"]
    if lo is None or hi == lo:
        return F.lit(0.0)
    return F.bround(F.lit(scale) * (F.col(col) - F.lit(lo)) / F.lit(hi - lo), places)


def average_rank(df: DataFrame, score: str, out: str = "rank") -> DataFrame:
    """1 + rows with a strictly higher score + (ties - 1) // 2, for a score with a
    bounded number of distinct values (the histogram is broadcast)."""
    hist = df.groupBy(score).agg(F.count(F.lit(1)).alias("_ties"))
    w = Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        score,
        (
            F.lit(1)
            + F.coalesce(F.sum("_ties").over(w), F.lit(0))
            + F.floor((F.col("_ties") - 1) / 2)
        )
        .cast("int")
        .alias(out),
    )
    return df.join(F.broadcast(ranks), score, "left")


def exact_quantiles(
    df: DataFrame, cols: list[str], q: float, *, bins: int = 2048, collect_limit: int = 4096
) -> dict[str, float | None]:
    """exact_quantile for several columns."""
    return {c: exact_quantile(df, c, q, bins=bins, collect_limit=collect_limit) for c in cols}
