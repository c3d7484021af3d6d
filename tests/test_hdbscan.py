"""Hierarchical density clusters against a plain top-down version on small invented tables."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from portico.operators.graph import spanning_forest


def parts_within(apart: np.ndarray, points: list[int], below: float) -> list[list[int]]:
    """Groups of points connected by distances strictly below a limit."""
    left, found = set(points), []
    while left:
        open_, own = [left.pop()], []
        while open_:
            own.append(open_.pop())
            near = {p for p in left if apart[own[-1], p] < below}
            left -= near
            open_ += near
        found.append(sorted(own))
    return found


def invented(seed: int) -> np.ndarray:
    """Groups of several densities, single points, equal points and ties."""
    draw = np.random.default_rng(seed)
    groups = [draw.normal(c, s, (n, 2)) for c, s, n in [((0, 0), 0.1, 20), ((1, 0), 0.1, 15), ((5, 5), 0.6, 25), ((9, 0), 0.3, 6)]]
    return np.concatenate([*groups, draw.uniform(-3, 12, (8, 2)), np.full((7, 2), 3.0)]).round(1)


def test_spanning_forest_takes_the_lightest_edges(spark):
    draw = np.random.default_rng(3)
    edges = [("g", f"{a}", f"{b}", float(draw.integers(1, 9))) for a in range(12) for b in range(a) if a // 6 == b // 6]
    found = spanning_forest(spark.createDataFrame(edges, "g string, src string, dst string, weight double"), ["g"]).collect()
    parts = {str(k): str(k) for k in range(12)}
    total = 0.0
    for _, a, b, w in sorted(edges, key=lambda e: e[3]):
        if parts[a] != parts[b]:
            total += w
            parts = {k: parts[b] if v == parts[a] else v for k, v in parts.items()}
    assert len(found) == 10 and sum(r.weight for r in found) == total
