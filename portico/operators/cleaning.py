"""Cleaning of the raw tables: empty rows, white space, 'nan' text, NaN readings,
required fields and exact repeats. Each step is a single projection or filter, so the
whole cleaning of a table is one pipelined stage (plus a shuffle for the repeat
collapse of keyed tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from portico.functions.numeric import nan_to_null
from portico.functions.text import clean_text, strip_ws
from portico.schemas import KEYS, LOG_TABLES, REQUIRED, TELEMETRY_COLUMNS


def all_null(df: DataFrame) -> Column:
    """True when every column is null (NaN counts as null)."""
    out = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DoubleType):
            out = out & (c.isNull() | F.isnan(c))
        else:
            out = out & c.isNull()
    return out


def clean_values(df: DataFrame) -> DataFrame:
    """Strip every text value, make the text 'nan' null, and make NaN readings null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            cols.append(clean_text(f.name).alias(f.name))
        elif isinstance(f.dataType, DoubleType):
            cols.append(nan_to_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def required_present(columns: list[str]) -> Column:
    out = F.lit(True)
    for c in columns:
        out = out & F.col(c).isNotNull()
    return out


def clean_table(df: DataFrame, name: str) -> DataFrame:
    """The cleaned form of raw table `name`, as the ingest writes it (before the key check)."""
    out = clean_values(df.where(~all_null(df)))
    out = out.where(required_present(REQUIRED[name]))
    if name in KEYS:
        out = out.distinct()
    return out


def clean_operations_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """The three logs stacked by column name into one telemetry table; repeats stay."""
    parts = []
    for fam, table in LOG_TABLES.items():
        df = logs[fam]
        present = set(df.columns)
        cols = []
        for name, typ in TELEMETRY_COLUMNS:
            if name == "log_family":
                cols.append(F.lit(fam).alias(name))
            elif name not in present:
                cols.append(F.lit(None).cast(typ).alias(name))
            elif name in ("door_id", "door_type", "usage_scenario"):
                cols.append(strip_ws(name).alias(name))
            elif name == "motor_command":
                cols.append(F.lower(strip_ws(name)).alias(name))
            elif name == "motor_temperature":
                cols.append(nan_to_null(name).alias(name))
            else:
                cols.append(F.col(name))
        part = df.select(*cols).where(
            F.col("timestamp").isNotNull()
            & F.col("door_id").isNotNull()
            & (F.col("door_id") != "")
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
