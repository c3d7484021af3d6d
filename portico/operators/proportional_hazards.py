"""Proportional hazards (Cox, 1972) with strata and open waits, by Newton's method.

The likelihood compares every ended wait with all waits of its stratum that last at least as long.
Waits are sorted into ranges of their length, one packed row each. In an iteration, tasks sum up
their ranges; the sums of all longer ranges are then where a range's own running sums begin. So a
range never needs the waits of another one, and the driver holds one row of sums for each range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Waits in a range (more only where that many have one length).
RANGE = 50_000
ITERATIONS = 60
#: Least information an ended wait must give on every mix of features; less means no finite maximum.
INFORMATION = 1e-7


class Fit(NamedTuple):
    """Coefficients and their standard errors; both None without a single finite maximum."""

    coefficients: np.ndarray | None
    errors: np.ndarray | None
    waits: int
    events: int


def _at_risk(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Per wait: exp(score), and its products with the features and with their pairs."""
    weight = np.exp(x @ coefficients)
    pairs = x[:, :, None] * x[:, None, :]
    return np.column_stack([weight, weight[:, None] * x, weight[:, None] * pairs.reshape(len(x), -1)])


def _pack(waits: DataFrame, features: Sequence[str]) -> DataFrame:
    """(stratum, range, data): each range's lengths, events and features, the longest first."""
    n = waits.count()
    ranges = max(math.ceil(n / RANGE), 1)
    shares = [k / ranges for k in range(1, ranges)] or [1.0]
    cuts = waits.agg(F.percentile_approx("length", shares, 100 * ranges)).first()[0] or []
    number = F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut < F.col("length")))

    def pack(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("length", ascending=False)
        data = own[["length", "ended", *features]].to_numpy(float).tobytes()
        return pd.DataFrame({"stratum": [key[0]], "range": [key[1]], "data": [data]})

    ranged = waits.select("stratum", number.alias("range"), "length", F.col("ended").cast("int").alias("ended"), *features)
    return ranged.groupBy("stratum", "range").applyInPandas(pack, "stratum string, range int, data binary").checkpoint()


def fit_hazards(waits: DataFrame, features: Sequence[str]) -> Fit:
    """Fit `waits` (stratum, length, ended, features...), none of them null."""
    size, packed = len(features), _pack(waits, features)
    schema = "stratum string, range int, sums array<double>"

    def over_ranges(of_range) -> list:
        """What `of_range` gives for each range's stratum, number, lengths, events and features."""

        def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for r in batch.itertuples():
                    data = np.frombuffer(r.data).reshape(-1, size + 2)
                    found.append(of_range(r.stratum, r.range, data[:, 0], data[:, 1] > 0, data[:, 2:]))
                yield pd.DataFrame({"stratum": batch["stratum"], "range": batch["range"], "sums": found})

        return packed.mapInPandas(each, schema).collect()

    def likelihood(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Logarithm, gradient and negative second derivatives."""
        sums = over_ranges(lambda s, k, length, ended, x: _at_risk(x, beta).sum(0))
        longer, running = {}, {}
        for r in sorted(sums, key=lambda r: -r["range"]):
            before = running.get(r["stratum"], np.zeros(1 + size + size * size))
            longer[r["stratum"], r["range"]] = before
            running[r["stratum"]] = before + np.array(r["sums"])

        def terms(stratum: str, number: int, length: np.ndarray, ended: np.ndarray, x: np.ndarray) -> np.ndarray:
            # Waits of one length are at risk together: each takes the sums behind the last of them.
            last = np.searchsorted(-length, -length, side="right") - 1
            risk = (longer[stratum, number] + np.cumsum(_at_risk(x, beta), 0))[last][ended]
            mean = risk[:, 1 : size + 1] / risk[:, :1]
            spread = (risk[:, size + 1 :] / risk[:, :1]).sum(0) - (mean.T @ mean).ravel()
            return np.concatenate([[(x[ended] @ beta - np.log(risk[:, 0])).sum()], (x[ended] - mean).sum(0), spread])

        total = np.sum([r["sums"] for r in over_ranges(terms)], 0)
        return total[0], total[1 : size + 1], total[size + 1 :].reshape(size, size)

    counts = np.sum([r["sums"] for r in over_ranges(lambda s, k, length, ended, x: [len(x), ended.sum()])] or [[0, 0]], 0)
    n, events = (int(c) for c in counts)
    none = Fit(None, None, n, events)
    if not events:
        return none
    beta = np.zeros(size)
    value, gradient, information = likelihood(beta)
    for _ in range(ITERATIONS):
        if np.linalg.eigvalsh(information)[0] < INFORMATION * events:
            return none
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < 1e-10:
            return Fit(beta, np.sqrt(np.diag(np.linalg.inv(information))), n, events)
        for _ in range(30):
            found = likelihood(beta + step)
            if np.isfinite(found[0]) and found[0] >= value - 1e-9 * abs(value):
                break
            step = step / 2
        beta, (value, gradient, information) = beta + step, found
    return none
