"""Sensor flag expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_flag_equals_one(flags: Sequence[str]) -> Column:
    """True when at least one listed flag equals exactly 1; nulls and an empty list give False."""
    if not flags:
        return F.lit(False)
    out = F.lit(False)
    for f in flags:
        out = out | F.coalesce(F.col(f) == 1, F.lit(False))
    return out


def any_flag_nonzero(flags: Sequence[str]) -> Column:
    """True when at least one listed flag is non-null and non-zero."""
    if not flags:
        return F.lit(False)
    out = F.lit(False)
    for f in flags:
        out = out | F.coalesce(F.col(f) != 0, F.lit(False))
    return out
