"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _close(a, b) -> bool:
    a, b = _norm(a, 12), _norm(b, 12)
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_row(a, b) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def _sort_key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def normalize(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches(df, root: str, sql: str, places: int = 6, ordered: bool = False):
    cols, expected = duck(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = [tuple(_norm(v, places) for v in r) for r in got]
    e = [tuple(_norm(v, places) for v in r) for r in expected]
    pairs_g, pairs_e = list(zip(g, got)), list(zip(e, expected))
    if not ordered:
        pairs_g.sort(key=lambda t: _sort_key(t[0]))
        pairs_e.sort(key=lambda t: _sort_key(t[0]))
    diffs = [(a[1], b[1]) for a, b in zip(pairs_g, pairs_e) if not _close_row(a[1], b[1])]
    assert not diffs, diffs[:5]
