"""Temperature shifts and hazard ratios against exhaustive and plain versions, on invented tables."""

import datetime as dt
import itertools

import numpy as np
import pytest

from portico.operators import proportional_hazards
from portico.operators.change_points import cheapest_division
from portico.plans import wear as job

DAY = dt.datetime(2024, 10, 1)


def division_cost(days: list[np.ndarray], shifts: tuple, penalty: float) -> float:
    cuts = [0, *shifts, len(days)]
    stretches = [np.concatenate(days[a:b]) for a, b in zip(cuts, cuts[1:])]
    return sum(((s - s.mean()) ** 2).sum() for s in stretches) + penalty * len(shifts)


@pytest.mark.parametrize("seed", range(8))
def test_division_is_the_cheapest_of_all(seed):
    draw = np.random.default_rng(seed)
    days = [draw.normal(draw.integers(0, 3), 1, draw.integers(1, 5)).round(seed % 2) for _ in range(9)]
    within = sum(((d - d.mean()) ** 2).sum() for d in days)
    penalty = [0.0, 1.0, 3.0, 9.0][seed % 4]
    every = [s for k in range(9) for s in itertools.combinations(range(1, 9), k)]
    best = min(every, key=lambda s: (round(division_cost(days, s, penalty), 9), len(s), s))
    found = cheapest_division(np.array(list(map(len, days)), float), np.array([d.mean() for d in days]), penalty)
    assert tuple(found) == best and within >= 0


def test_planted_shifts_are_found_wherever_they_lie(spark):
    draw = np.random.default_rng(1)
    rows = []
    for door, steps in {"a": [(0, 40), (12, 43)], "b": [(0, 50)], "c": [(0, 30), (5, 26), (20, 33)]}.items():
        for day in range(30):
            level = [t for start, t in steps if start <= day][-1]
            rows += [(door, DAY + dt.timedelta(days=day, hours=h), float(t)) for h, t in enumerate(draw.normal(level, 1, 9))]
    rows += [("a", DAY, None), ("d", DAY, 20.0)]
    schema = "door_id string, timestamp timestamp_ntz, motor_temperature double"
    found = {}
    for added in (0.0, 1e6):
        moved = [(d, t, None if v is None else v + added) for d, t, v in rows]
        stretches = job.temperature_stretches(spark.createDataFrame(moved, schema)).collect()
        found[added] = sorted((r.door_id, (r.first_day - DAY.date()).days, r.readings, r.change is None) for r in stretches)
    assert found[0.0] == found[1e6] == [
        ("a", 0, 108, True), ("a", 12, 162, False), ("b", 0, 270, True),
        ("c", 0, 45, True), ("c", 5, 135, False), ("c", 20, 90, False), ("d", 0, 1, True),
    ]
    assert job.temperature_stretches(spark.createDataFrame([], schema)).isEmpty()


def plain_likelihood(beta, strata, length, ended, x) -> float:
    scores = x @ beta
    risk = [np.exp(scores[(strata == s) & (length >= t)]).sum() for s, t in zip(strata, length)]
    return (scores - np.log(risk))[ended].sum()


def waits(spark, strata, length, ended, x):
    rows = [(str(s), float(t), bool(e), *map(float, v)) for s, t, e, v in zip(strata, length, ended, x)]
    return spark.createDataFrame(rows, "stratum string, length double, ended boolean, a double, b double")


def test_hazards_maximise_the_plain_likelihood(spark, monkeypatch):
    monkeypatch.setattr(proportional_hazards, "RANGE", 60)
    draw = np.random.default_rng(6)
    n = 400
    strata, x = draw.integers(0, 2, n), draw.normal(size=(n, 2))
    length = np.ceil(draw.exponential(np.exp(-x @ [0.8, -0.4]) * (1 + 4 * strata)) * 8)  # with many ties
    ended = draw.random(n) < 0.8
    fit = proportional_hazards.fit_hazards(waits(spark, strata, length, ended, x), ["a", "b"])
    assert fit[2:] == (n, ended.sum()) and fit.coefficients == pytest.approx([0.8, -0.4], abs=0.2)

    def value(*moved: float) -> float:
        return plain_likelihood(fit.coefficients + moved, strata, length, ended, x)

    h = 1e-3
    assert [value(h, 0) - value(-h, 0), value(0, h) - value(0, -h)] == pytest.approx([0, 0], abs=1e-7)
    cross = (value(h, h) - value(h, -h) - value(-h, h) + value(-h, -h)) / 4 / h**2
    own = [(2 * value(0, 0) - value(*e) - value(*(-v for v in e))) / h**2 for e in ((h, 0), (0, h))]
    information = np.array([[own[0], -cross], [-cross, own[1]]])
    assert fit.errors == pytest.approx(np.sqrt(np.diag(np.linalg.inv(information))), rel=1e-3)


def test_no_finite_maximum_gives_no_ratios(spark):
    n = np.arange(1, 9)
    ordered = waits(spark, n * 0, n, n > 0, np.column_stack([-n, n % 3]))  # larger values always end sooner
    flat = waits(spark, n * 0, n, n > 0, np.column_stack([n % 2, n * 0]))
    for table in (ordered, flat, ordered.where("not ended"), ordered.limit(0)):
        assert proportional_hazards.fit_hazards(table, ["a", "b"]).coefficients is None


def test_every_metric_has_a_hazard_ratio(spark, sf001):
    rows = job.incident_hazard_factors(spark, sf001).collect()
    assert len(rows) == 5 and len({(r.waits, r.events) for r in rows}) == 1
    assert all(r.hazard_ratio > 0 and r.standard_error > 0 for r in rows) and rows[0].waits > rows[0].events > 0
