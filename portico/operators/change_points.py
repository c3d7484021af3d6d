"""Division of each door's days into stretches of even temperature.

A stretch costs the squared differences between its readings and their mean, and every stretch
after the first a fixed penalty; of all divisions the cheapest counts. Differences within a day are
the same in every division, so sums for each door and day are all that has to be known.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less than this share of all squares are equal but for rounding.
ROUNDING = 1e-12

_STRETCHES = "door_id string, first_day date, last_day date, readings long, avg_motor_temp double, change double"


def cheapest_division(counts: np.ndarray, means: np.ndarray, penalty: float) -> list[int]:
    """Where stretches after the first begin. Of equal costs fewer stretches count, then earlier shifts."""
    n, weighted, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (counts, counts * means, counts * means**2))
    slack = ROUNDING * (squares[-1] + penalty) + 1e-300
    costs, shifts = np.full(len(n), -penalty), [[]]
    for end in range(1, len(n)):
        held, sums = n[end] - n[:end], weighted[end] - weighted[:end]
        total = costs[:end] + penalty + np.maximum(squares[end] - squares[:end] - sums**2 / held, 0)
        costs[end] = total.min()
        starts = np.flatnonzero(total <= costs[end] + slack).tolist()
        found = ([*shifts[start], start] if start else [] for start in starts)
        shifts.append(min(found, key=lambda own: (len(own), own)))
    return shifts[-1]


def temperature_stretches(readings: DataFrame) -> DataFrame:
    """Each door's stretches of `readings` (door_id, timestamp, motor_temperature), whose nulls don't count.

    The penalty is 2 v ln(n) for a door with n readings, v being the variance of readings within a
    door's day over the whole fleet.
    """
    temperature = F.col("motor_temperature")
    days = readings.where(temperature.isNotNull()).groupBy("door_id", F.to_date("timestamp").alias("day"))
    days = days.agg(
        F.count("*").alias("n"), F.avg(temperature).alias("mean"), (F.var_pop(temperature) * F.count("*")).alias("within")
    ).checkpoint()
    squares, free = days.agg(F.sum("within"), F.sum("n") - F.count("*")).first()
    variance = squares / free if free else 0.0

    def divide(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("day", ignore_index=True)
        counts, means = own["n"].to_numpy(float), own["mean"].to_numpy()
        # Around their own mean, so that steady hot doors lose no digits.
        middle = np.average(means, weights=counts)
        starts = [0, *cheapest_division(counts, means - middle, 2 * variance * np.log(counts.sum()))]
        ends = np.array([*starts[1:], len(own)]) - 1
        held = np.add.reduceat(counts, starts)
        average = middle + np.add.reduceat(counts * (means - middle), starts) / held
        return pd.DataFrame(
            {
                "door_id": own["door_id"].iloc[0],
                "first_day": own["day"].to_numpy()[starts],
                "last_day": own["day"].to_numpy()[ends],
                "readings": held.astype(int),
                "avg_motor_temp": average,
                "change": np.diff(average, prepend=np.nan),
            }
        )

    found = days.groupBy("door_id").applyInPandas(divide, _STRETCHES)
    return found.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))
