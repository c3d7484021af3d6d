"""Ingest and data-quality jobs over the raw door tables.

ingest_raw_tables loads each raw table into a typed, cleaned result table, one job per
table, skipping tables already written and letting one failure not stop the rest. The
other functions expose the cleaned tables and the quality reports on their own.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
)

from portico.functions.sql_text import clean, nan_null, strip
from portico.operators import cleaning, lookups, quality
from portico.operators.cleaning import all_null, clean_values, required_present
from portico.plans.context import default_warehouse
from portico.schemas import KEYS, LOG_TABLES, RAW_TABLES, REQUIRED, SCHEMAS, TELEMETRY_COLUMNS
from portico.sources.csv import read_csv, write_csv
from portico.sources.tables import read_logs, read_raw
from portico.sources.warehouse import KeyViolation, Warehouse

TELEMETRY_TABLE = "operations_telemetry"
REPORTED_TABLES = [
    "pedestrian_operations_log",
    "industrial_operations_log",
    "garage_operations_log",
    "incident_events",
    "doors_registry",
    "maintenance_history",
]


def clean_operations_logs_frame(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_operations_logs(read_logs(spark, root))


def clean_operations_logs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stacked, cleaned telemetry, stored partitioned by calendar day."""
    wh = Warehouse(spark, warehouse or default_warehouse(spark, "telemetry"))
    # Rows of a day go to one task, or to several of bounded size, instead of each task writing
    # a small file for every day.
    df = clean_operations_logs_frame(spark, root).withColumn("day", F.to_date("timestamp")).hint("rebalance", "day")
    stored = wh.replace(df, TELEMETRY_TABLE, partition_by=["day"])
    return stored.select(*[c for c, _ in TELEMETRY_COLUMNS])


def _cleaned(spark: SparkSession, root: str, name: str) -> DataFrame:
    return cleaning.clean_table(read_raw(spark, root, name), name)


def clean_incident_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident id, text stripped, repeated deliveries collapsed."""
    return _cleaned(spark, root, "incident_events")


def clean_doors_registry(spark: SparkSession, root: str) -> DataFrame:
    """One row per registered door, text stripped, case and long values kept."""
    return _cleaned(spark, root, "doors_registry")


def clean_maintenance_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per maintained door; the empty prediction columns stay null."""
    return _cleaned(spark, root, "maintenance_history")


def required_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Null or blank required fields per raw table and column."""
    return quality.required_field_report({t: read_raw(spark, root, t) for t in REPORTED_TABLES})


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Null keys, repeated rows and conflicting keys of every keyed raw table."""
    return quality.primary_key_check({t: read_raw(spark, root, t) for t in KEYS})


def raw_shape_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Raw against cleaned rows and columns per table."""
    return quality.raw_shape_reconciliation({t: read_raw(spark, root, t) for t in REPORTED_TABLES})


def registry_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Registered doors per country name and door type, largest countries first."""
    return lookups.registry_type_pivot(read_raw(spark, root, "doors_registry"))


def door_context_trace(spark: SparkSession, root: str) -> DataFrame:
    """Pedestrian readings with environment, criticality and SLA through the name join."""
    return lookups.door_context_trace(
        read_raw(spark, root, "pedestrian_operations_log"),
        read_raw(spark, root, "doors_registry"),
        read_raw(spark, root, "context_criticality"),
    )


def door_context_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Registered doors with criticality through the criticality id."""
    return lookups.door_context_by_id(
        read_raw(spark, root, "doors_registry"), read_raw(spark, root, "context_criticality")
    )


def incidents_by_alert_type(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and affected doors per alert type with its name and severity."""
    return lookups.incidents_by_alert_type(
        read_raw(spark, root, "incident_events"), read_raw(spark, root, "alert_types")
    )


def maintenance_csv_roundtrip(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Export the cleaned history as CSV parts with a header and read it back typed."""
    wh = Warehouse(spark, warehouse or default_warehouse(spark, "maintenance-csv"))
    path = wh.path("maintenance_history_csv")
    write_csv(clean_maintenance_history(spark, root), path)
    return read_csv(spark, path, SCHEMAS["maintenance_history"])


# ------------------------------------------------------------------------- ingest job

log = logging.getLogger(__name__)

INGEST_STATUS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_dropped_empty", LongType()),
        StructField("rows_dropped_required", LongType()),
        StructField("repeats_removed", LongType()),
        StructField("rows_written", LongType()),
        StructField("status", StringType()),
    ]
)


def ingest_table(
    spark: SparkSession, root: str, wh: Warehouse, name: str, reload: bool = False
) -> tuple:
    """Load one raw table; returns its status row.

    One aggregate over the raw rows counts empty rows and rows missing a required
    field after cleaning; the write is a second pass. Keyed tables are staged and
    their key checked before the target is touched; written rows are reconciled with
    the cleaned rows.
    """
    raw = read_raw(spark, root, name)
    if wh.exists(name) and not reload:
        stored = wh.read(name).count()
        return (name, None, None, None, None, stored, "skipped")
    empty = all_null(raw)
    cleaned = clean_values(raw.where(~empty))
    kept = cleaned.where(required_present(REQUIRED[name]))
    counts = (
        clean_values(raw.withColumn("_empty", empty))
        .select("_empty", required_present(REQUIRED[name]).alias("_ok"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("_empty").alias("empty"),
            F.count_if("_ok").alias("ok"),
        )
        .first()
    )
    rows_read, empty_n, kept_n = counts["n"], counts["empty"], counts["ok"]
    key = KEYS.get(name)
    out = kept.distinct() if key else kept
    cleaned_n = out.count() if key else kept_n
    try:
        written, status = wh.replace(out, name, key=key).count(), "loaded"
    except KeyViolation as error:
        log.error("%s", error)
        written, status = 0, "failed"
    if status == "loaded" and written != cleaned_n:
        raise RuntimeError(f"{name}: wrote {written} rows, cleaning gave {cleaned_n}")
    return (
        name,
        rows_read,
        empty_n,
        rows_read - empty_n - kept_n,
        kept_n - cleaned_n,
        written,
        status,
    )


def ingest_raw_tables(
    spark: SparkSession, root: str, warehouse: str | None = None, parallel_tables: int = 4, reload: bool = False
) -> DataFrame:
    """Load every raw door table; one status row per table.

    A table that is already in the warehouse is skipped, or replaced with `reload`.
    """
    wh = Warehouse(spark, warehouse or default_warehouse(spark, "ingest"))

    def load(name: str) -> tuple:
        try:
            return ingest_table(spark, root, wh, name, reload)
        except Exception:
            # Whatever is wrong with one table must not keep the others from loading.
            log.exception("table %s was not loaded", name)
            return (name, None, None, None, None, 0, "failed")

    # Tables are independent jobs; running a few at once keeps the cluster busy while
    # the small lookups load, and one failure does not stop the others.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        rows = list(pool.map(load, RAW_TABLES))
    return spark.createDataFrame(rows, INGEST_STATUS_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _fields(name: str):
    return SCHEMAS[name].fields


def _clean_select(name: str) -> str:
    cols = []
    for f in _fields(name):
        t = f.dataType.simpleString()
        if t == "string":
            cols.append(f"{clean(f.name)} AS {f.name}")
        elif t == "double":
            cols.append(f"{nan_null(f.name)} AS {f.name}")
        else:
            cols.append(f'"{f.name}"' if f.name == "timestamp" else f.name)
    return ", ".join(cols)


def _all_null_sql(name: str) -> str:
    parts = []
    for f in _fields(name):
        n = f'"{f.name}"' if f.name == "timestamp" else f.name
        if f.dataType.simpleString() == "double":
            parts.append(f"({n} IS NULL OR isnan({n}))")
        else:
            parts.append(f"{n} IS NULL")
    return " AND ".join(parts)


def _req_sql(name: str) -> str:
    return " AND ".join(
        f'"{c}" IS NOT NULL' if c == "timestamp" else f"{c} IS NOT NULL" for c in REQUIRED[name]
    )


def clean_table_sql(name: str) -> str:
    distinct = "DISTINCT " if name in KEYS else ""
    return (
        f"SELECT {distinct}* FROM (SELECT {_clean_select(name)} FROM {name} "
        f"WHERE NOT ({_all_null_sql(name)})) WHERE {_req_sql(name)}"
    )


CLEAN_INCIDENT_EVENTS_SQL = clean_table_sql("incident_events")
CLEAN_DOORS_REGISTRY_SQL = clean_table_sql("doors_registry")
CLEAN_MAINTENANCE_HISTORY_SQL = clean_table_sql("maintenance_history")
MAINTENANCE_CSV_ROUNDTRIP_SQL = CLEAN_MAINTENANCE_HISTORY_SQL


def _telemetry_branch(fam: str, table: str) -> str:
    present = {f.name: f.dataType.simpleString() for f in _fields(table)}
    sqltype = {"string": "VARCHAR", "int": "INTEGER", "double": "DOUBLE", "timestamp_ntz": "TIMESTAMP"}
    cols = []
    for name, typ in TELEMETRY_COLUMNS:
        if name == "log_family":
            cols.append(f"'{fam}' AS log_family")
        elif name not in present:
            cols.append(f"CAST(NULL AS {sqltype[typ.simpleString()]}) AS {name}")
        elif name in ("door_id", "door_type", "usage_scenario"):
            cols.append(f"{strip(name)} AS {name}")
        elif name == "motor_command":
            cols.append(f"lower({strip(name)}) AS {name}")
        elif name == "motor_temperature":
            cols.append(f"{nan_null(name)} AS {name}")
        elif name == "timestamp":
            cols.append('"timestamp"')
        else:
            cols.append(name)
    return (
        f"SELECT * FROM (SELECT {', '.join(cols)} FROM {table}) "
        f"WHERE \"timestamp\" IS NOT NULL AND door_id IS NOT NULL AND door_id <> ''"
    )


CLEAN_OPERATIONS_LOGS_SQL = "\nUNION ALL\n".join(
    _telemetry_branch(fam, table) for fam, table in LOG_TABLES.items()
)


def _blank_sql(name: str, col: str) -> str:
    t = {f.name: f.dataType.simpleString() for f in _fields(name)}[col]
    c = f'"{col}"' if col == "timestamp" else col
    if t == "string":
        return f"({c} IS NULL OR {strip(c)} = '')"
    return f"{c} IS NULL"


REQUIRED_FIELD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count_if({_blank_sql(t, c)}) AS BIGINT) AS null_rows, count(*) AS rows_total, "
    f"CAST(count_if({' OR '.join(_blank_sql(t, x) for x in REQUIRED[t])}) AS BIGINT) AS rows_failing_any "
    f"FROM {t}"
    for t in REPORTED_TABLES
    for c in REQUIRED[t]
)


def _pk_sql(name: str) -> str:
    key = KEYS[name]
    cols = ", ".join(
        f"{strip(f.name)} AS {f.name}" if f.dataType.simpleString() == "string" else f.name
        for f in _fields(name)
    )
    null_any = " OR ".join(f"{k} IS NULL" for k in key)
    keys = ", ".join(key)
    return f"""SELECT '{name}' AS table_name, '{",".join(key)}' AS key_columns,
  (SELECT count(*) FROM s_{name}) AS rows,
  (SELECT CAST(count_if({null_any}) AS BIGINT) FROM s_{name}) AS null_keys,
  (SELECT count(*) FROM s_{name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s_{name})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM s_{name}) WHERE NOT ({null_any})
      GROUP BY {keys} HAVING count(*) > 1)) AS conflicting_keys,
  (SELECT count_if({null_any}) FROM s_{name}) = 0 AND
  (SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM s_{name}) WHERE NOT ({null_any})
      GROUP BY {keys} HAVING count(*) > 1)) = 0 AS passed""", f"s_{name} AS (SELECT {cols} FROM {name})"


PRIMARY_KEY_CHECK_SQL = (
    "WITH " + ",\n".join(_pk_sql(t)[1] for t in KEYS) + "\n"
    + "\nUNION ALL\n".join(_pk_sql(t)[0] for t in KEYS)
)

RAW_SHAPE_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS raw_rows, "
    f"{len(_fields(t))} AS raw_columns, (SELECT count(*) FROM ({clean_table_sql(t)})) AS clean_rows, "
    f"{len(_fields(t))} AS clean_columns, "
    f"(SELECT count(*) FROM {t}) = (SELECT count(*) FROM ({clean_table_sql(t)})) AS rows_match"
    for t in REPORTED_TABLES
)

REGISTRY_TYPE_PIVOT_SQL = f"""
SELECT {strip('country_name')} AS country_name,
  CAST(count_if({strip('door_type')} = 'ECOline Pedestrian') AS BIGINT) AS ecoline_pedestrian,
  CAST(count_if({strip('door_type')} = 'ROLLfast Industrial 300') AS BIGINT) AS rollfast_industrial_300,
  CAST(count_if({strip('door_type')} = 'ECOline Home') AS BIGINT) AS ecoline_home,
  count(*) AS total_doors
FROM doors_registry GROUP BY 1
ORDER BY total_doors DESC, country_name ASC NULLS LAST
"""

DOOR_CONTEXT_TRACE_SQL = f"""
SELECT l."timestamp" AS log_timestamp, {strip('l.door_id')} AS door_id,
       {strip('r.installation_environment')} AS installation_environment,
       {strip('c.criticality_level')} AS criticality_level, {strip('c.sla_category')} AS sla_category
FROM pedestrian_operations_log l
JOIN doors_registry r ON {strip('r.door_id')} = {strip('l.door_id')}
JOIN context_criticality c ON {strip('c.environment_type')} = {strip('r.installation_environment')}
WHERE l."timestamp" IS NOT NULL AND l.door_id IS NOT NULL
"""

DOOR_CONTEXT_BY_ID_SQL = f"""
SELECT r.door_id, {strip('r.installation_environment')} AS installation_environment,
       {strip('c.environment_type')} AS environment_type,
       {strip('c.criticality_level')} AS criticality_level, {strip('c.sla_category')} AS sla_category,
       CASE WHEN r.installation_environment IS NULL OR c.environment_type IS NULL THEN NULL
            ELSE {strip('r.installation_environment')} = {strip('c.environment_type')} END AS names_agree
FROM doors_registry r
LEFT JOIN context_criticality c ON {strip('c.context_criticality_id')} = {strip('r.context_criticality_id')}
"""

INCIDENTS_BY_ALERT_TYPE_SQL = f"""
WITH inc AS (
  SELECT incident_id, {strip('alert_type_id')} AS alert_type_id, {strip('door_id')} AS door_id
  FROM incident_events WHERE alert_type_id IS NOT NULL
), per AS (
  SELECT alert_type_id, count(DISTINCT incident_id) AS incidents, count(DISTINCT door_id) AS doors
  FROM inc GROUP BY alert_type_id
)
SELECT p.alert_type_id, {strip('a.alert_type')} AS alert_type,
       {strip('a.technical_severity')} AS technical_severity, p.incidents, p.doors
FROM per p LEFT JOIN alert_types a ON {strip('a.alert_type_id')} = p.alert_type_id
"""


def _ingest_sql(name: str) -> str:
    kept = (
        f"(SELECT * FROM (SELECT {_clean_select(name)} FROM {name} "
        f"WHERE NOT ({_all_null_sql(name)})) WHERE {_req_sql(name)})"
    )
    nonempty = f"(SELECT count(*) FROM {name} WHERE NOT ({_all_null_sql(name)}))"
    if name in KEYS:
        keys = ", ".join(KEYS[name])
        dist = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {kept}))"
        ok = (
            f"(SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM {kept}) "
            f"GROUP BY {keys} HAVING count(*) > 1)) = 0"
        )
    else:
        dist = f"(SELECT count(*) FROM {kept})"
        ok = "true"
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
        f"(SELECT count(*) FROM {name}) - {nonempty} AS rows_dropped_empty, "
        f"{nonempty} - (SELECT count(*) FROM {kept}) AS rows_dropped_required, "
        f"(SELECT count(*) FROM {kept}) - {dist} AS repeats_removed, "
        f"CASE WHEN {ok} THEN {dist} ELSE 0 END AS rows_written, "
        f"CASE WHEN {ok} THEN 'loaded' ELSE 'failed' END AS status"
    )


INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(_ingest_sql(t) for t in RAW_TABLES)
