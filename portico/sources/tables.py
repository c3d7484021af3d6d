"""Read the raw door tables with their declared schemas.

Tables live as `<root>/<name>.parquet` (a file or a folder of parts). The declared
schema binds columns by name, so an unexpected type fails fast instead of being
silently inferred, and Catalyst still prunes columns and pushes filters to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.functions.numeric import nan_to_null
from portico.functions.text import strip_ws
from portico.schemas import LOG_FAMILIES, LOG_TABLES, SCHEMAS, TELEMETRY_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three operation logs by family name."""
    return {fam: read_raw(spark, root, LOG_TABLES[fam]) for fam in LOG_FAMILIES}


_TELEMETRY_TYPES = dict(TELEMETRY_COLUMNS)


def stack_logs(
    logs: dict[str, DataFrame],
    columns: Sequence[str],
    *,
    extra: dict[str, dict[str, Column]] | None = None,
    families: Iterable[str] | None = None,
) -> DataFrame:
    """Stack the logs by column name into (log_family, timestamp, door_id, *columns).

    Rows with a null timestamp or door_id are dropped and door_id is stripped; repeated
    rows stay. A column a log lacks becomes a typed null. `extra` adds per-family
    expressions evaluated before the union (for example a row flag built from that
    family's own sensor list). Only the named columns reach the scan.
    """
    extra = extra or {}
    fams = list(families) if families is not None else LOG_FAMILIES
    extra_names: list[str] = []
    for fam in fams:
        for k in extra.get(fam, {}):
            if k not in extra_names:
                extra_names.append(k)
    parts = []
    for fam in fams:
        df = logs[fam]
        present = set(df.columns)
        door = strip_ws("door_id")
        cols = [F.lit(fam).alias("log_family"), F.col("timestamp"), door.alias("door_id")]
        for c in columns:
            if c in present:
                col = F.col(c)
                if c == "motor_temperature":
                    col = nan_to_null(col)
                cols.append(col.alias(c))
            else:
                cols.append(F.lit(None).cast(_TELEMETRY_TYPES[c]).alias(c))
        fam_extra = extra.get(fam, {})
        for k in extra_names:
            if k in fam_extra:
                cols.append(fam_extra[k].alias(k))
            else:
                cols.append(F.lit(None).alias(k))
        cond = F.col("timestamp").isNotNull() & F.col("door_id").isNotNull()
        part = df.where(cond).select(*cols)
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def command_is_open(c: str = "motor_command") -> Column:
    """Opening command, compared after stripping and lower-casing."""
    return F.lower(strip_ws(F.col(c))) == F.lit("open")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_raw_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw table read as a stream of arriving Parquet files, with its declared schema.

    A table stored as one file is watched in its folder through a file-name filter;
    a table stored as a folder of parts is watched as that folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
