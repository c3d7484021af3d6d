"""Shared pieces of the DuckDB reference SQL (stacked, cleaned logs)."""

from __future__ import annotations

from collections.abc import Sequence

from portico.functions.sql_text import nan_null, strip
from portico.schemas import LOG_FAMILIES, LOG_TABLES, SCHEMAS

_TYPES = {"timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP", "string": "VARCHAR", "int": "INTEGER", "double": "DOUBLE"}


def _sqltype(t) -> str:
    return _TYPES[t.simpleString()] if t.simpleString() in _TYPES else "VARCHAR"


def logs_sql(
    columns: Sequence[str],
    flags: dict[str, Sequence[str]] | None = None,
    flag_test: str = "= 1",
    families: Sequence[str] = tuple(LOG_FAMILIES),
) -> str:
    """UNION ALL of the logs with log_family, timestamp, stripped door_id and columns.

    With `flags`, adds `sensor_hit`: any listed flag satisfies `flag_test`.
    """
    from portico.schemas import TELEMETRY_COLUMNS

    types = dict(TELEMETRY_COLUMNS)
    parts = []
    for fam in families:
        table = LOG_TABLES[fam]
        present = {f.name for f in SCHEMAS[table].fields}
        cols = [f"'{fam}' AS log_family", '"timestamp"', f"{strip('door_id')} AS door_id"]
        for c in columns:
            if c in present:
                expr = nan_null(c) if c == "motor_temperature" else c
                cols.append(f"{expr} AS {c}")
            else:
                cols.append(f"CAST(NULL AS {_sqltype(types[c])}) AS {c}")
        if flags is not None:
            fl = flags.get(fam, [])
            hit = " OR ".join(f"coalesce({f} {flag_test}, false)" for f in fl) or "false"
            cols.append(f"({hit}) AS sensor_hit")
        parts.append(
            f"SELECT {', '.join(cols)} FROM {table} "
            f'WHERE "timestamp" IS NOT NULL AND door_id IS NOT NULL'
        )
    return "\n  UNION ALL\n  ".join(parts)


def is_open_sql(c: str = "motor_command") -> str:
    return f"coalesce(lower({strip(c)}) = 'open', false)"
