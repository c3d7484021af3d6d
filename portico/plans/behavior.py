"""Behaviour metrics jobs: how heavily each door is used and how hot it runs.

The door_behavior_metrics job writes the typed metrics table used by segmentation;
the other functions expose its parts and its quality report as their own results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portico.operators import behavior as ops
from portico.plans.context import default_warehouse
from portico.plans.sqlgen import is_open_sql, logs_sql
from portico.schemas import BEHAVIOR_FLAGS
from portico.sources.tables import read_logs, read_raw
from portico.sources.warehouse import Warehouse

BEHAVIOR_TABLE = "door_behavior_metrics"


def daily_door_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Opening cycles and rows per log family, door and calendar day."""
    return ops.daily_door_cycles(read_logs(spark, root))


def door_cycle_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Total cycles, active days, peak day and first/last day per log family and door."""
    return ops.door_cycle_rollup(ops.daily_door_cycles(read_logs(spark, root)))


def door_sensor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded temperature statistics and sensor-activated rows per log family and door."""
    return ops.door_sensor_stats(read_logs(spark, root))


def behavior_metrics_frame(spark: SparkSession, root: str) -> DataFrame:
    """The behaviour metrics before the duplicate check and the write."""
    return ops.behavior_metrics(read_logs(spark, root), read_raw(spark, root, "doors_registry"))


def door_behavior_metrics(
    spark: SparkSession, root: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the metrics, reject repeated door ids, and replace the stored table.

    A KeyViolation leaves any previous table in place. Returns the stored table.
    """
    wh = Warehouse(spark, warehouse or default_warehouse(spark, "behavior"))
    return wh.replace(behavior_metrics_frame(spark, root), BEHAVIOR_TABLE, key=["door_id"])


def behavior_metrics_quality(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate, unregistered and uncovered doors of the metrics, as one row."""
    logs = read_logs(spark, root)
    registry = read_raw(spark, root, "doors_registry")
    return ops.behavior_metrics_quality(ops.behavior_metrics(logs, registry), registry)


def logged_door_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every logged door with log count, readings, first/last reading and registry status."""
    return ops.logged_door_activity(read_logs(spark, root), read_raw(spark, root, "doors_registry"))


def unregistered_logged_doors(spark: SparkSession, root: str) -> DataFrame:
    """Doors that send telemetry but are missing from the registry."""
    return ops.unregistered_logged_doors(
        read_logs(spark, root), read_raw(spark, root, "doors_registry")
    )


def behavior_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Metric doors per environment and per door type, with a named null group."""
    return ops.behavior_category_counts(behavior_metrics_frame(spark, root))


def behavior_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum, mean and null count of each rounded metric."""
    return ops.behavior_numeric_summary(behavior_metrics_frame(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BEHAVIOR_ROWS = f"""
behavior_rows AS (
  SELECT log_family, door_id, CAST("timestamp" AS DATE) AS day,
         {is_open_sql()} AS is_open, motor_temperature, sensor_hit
  FROM (
  {logs_sql(["motor_command", "motor_temperature"], flags=BEHAVIOR_FLAGS)}
  )
)"""

DAILY_DOOR_CYCLES_SQL = f"""
WITH {_BEHAVIOR_ROWS}
SELECT log_family, door_id, day, count(*) AS rows,
       CAST(count_if(is_open) AS BIGINT) AS cycles
FROM behavior_rows GROUP BY log_family, door_id, day
"""

DOOR_CYCLE_ROLLUP_SQL = f"""
WITH {_BEHAVIOR_ROWS},
daily AS (
  SELECT log_family, door_id, day, CAST(count_if(is_open) AS BIGINT) AS cycles
  FROM behavior_rows GROUP BY ALL
)
SELECT log_family, door_id, CAST(sum(cycles) AS BIGINT) AS total_cycles,
       count(*) AS active_days, CAST(max(cycles) AS BIGINT) AS peak_day_cycles,
       min(day) AS first_day, max(day) AS last_day
FROM daily GROUP BY log_family, door_id
"""

DOOR_SENSOR_STATS_SQL = f"""
WITH {_BEHAVIOR_ROWS}
SELECT log_family, door_id, count(motor_temperature) AS temp_readings,
       avg(motor_temperature) AS avg_motor_temp,
       stddev_samp(motor_temperature) AS temp_stddev,
       CAST(count_if(sensor_hit) AS BIGINT) AS sensor_rows, count(*) AS total_rows
FROM behavior_rows GROUP BY log_family, door_id
"""

_METRICS = f"""
{_BEHAVIOR_ROWS},
daily AS (
  SELECT log_family, door_id, day, CAST(count_if(is_open) AS BIGINT) AS cycles
  FROM behavior_rows GROUP BY ALL
),
cyc AS (
  SELECT log_family, door_id, sum(cycles) AS total, count(*) AS days, max(cycles) AS peak
  FROM daily GROUP BY ALL
),
sens AS (
  SELECT log_family, door_id, avg(motor_temperature) AS t_mean,
         abs(sum(CAST(round(motor_temperature * 1e9) AS HUGEINT))) AS t_abs,
         sum(CAST(round(motor_temperature * 1e9) AS HUGEINT)) < 0 AS t_neg,
         count(motor_temperature) AS t_n,
         stddev_samp(motor_temperature) AS t_std,
         count_if(sensor_hit) AS hits, count(*) AS n
  FROM behavior_rows GROUP BY ALL
),
metrics AS (
  SELECT c.door_id,
    CAST(((20 * c.total + c.days) // (2 * c.days)) / 10.0 AS DECIMAL(8,1)) AS avg_cycles_per_day,
    CAST(c.peak AS DECIMAL(8,1)) AS peak_usage_cycles,
    CAST((CASE WHEN s.t_neg THEN -1 ELSE 1 END) *
         (s.t_abs // (s.t_n * 100000000) +
          CASE WHEN 2 * (s.t_abs % (s.t_n * 100000000)) > s.t_n * 100000000
                 OR (2 * (s.t_abs % (s.t_n * 100000000)) = s.t_n * 100000000
                     AND (s.t_abs // (s.t_n * 100000000)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0
         AS DECIMAL(5,1)) AS avg_motor_temp,
    CAST(round_even(s.t_std, 2) AS DECIMAL(5,2)) AS temp_variability,
    CAST(((2000 * s.hits + s.n) // (2 * s.n)) / 1000.0 AS DECIMAL(5,3)) AS sensor_activation_rate,
    r.installation_environment AS environment, r.door_type
  FROM cyc c JOIN sens s USING (log_family, door_id)
  LEFT JOIN doors_registry r ON r.door_id = c.door_id
)"""

DOOR_BEHAVIOR_METRICS_SQL = f"""
WITH {_METRICS}
SELECT * FROM metrics
"""

BEHAVIOR_METRICS_QUALITY_SQL = f"""
WITH {_METRICS},
per_door AS (SELECT door_id, count(*) AS n FROM metrics GROUP BY door_id),
logged AS (SELECT DISTINCT door_id FROM behavior_rows)
SELECT
  (SELECT count(*) FROM metrics) AS metric_rows,
  CAST((SELECT coalesce(sum(n - 1), 0) FROM per_door) AS BIGINT) AS duplicate_surplus,
  (SELECT count(*) FROM metrics m
     WHERE NOT EXISTS (SELECT 1 FROM doors_registry r WHERE r.door_id = m.door_id))
     AS unregistered_doors,
  (SELECT count(*) FROM logged) AS distinct_logged_doors,
  (SELECT count(*) FROM logged) - (SELECT count(*) FROM metrics) AS coverage_gap
"""

LOGGED_DOOR_ACTIVITY_SQL = f"""
WITH rows AS ({logs_sql([])})
SELECT door_id, CAST(count(DISTINCT log_family) AS INTEGER) AS logs, count(*) AS readings,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       door_id IN (SELECT door_id FROM doors_registry WHERE door_id IS NOT NULL) AS registered
FROM rows GROUP BY door_id
"""

UNREGISTERED_LOGGED_DOORS_SQL = f"""
WITH rows AS ({logs_sql([])})
SELECT log_family, door_id, count(*) AS readings
FROM rows
WHERE door_id NOT IN (SELECT door_id FROM doors_registry WHERE door_id IS NOT NULL)
GROUP BY log_family, door_id
"""

BEHAVIOR_CATEGORY_COUNTS_SQL = f"""
WITH {_METRICS}
SELECT 'environment' AS dimension, coalesce(environment, '(NULL)') AS value, count(*) AS doors
FROM metrics GROUP BY 2
UNION ALL
SELECT 'door_type', coalesce(door_type, '(NULL)'), count(*) FROM metrics GROUP BY 2
ORDER BY dimension, value
"""

BEHAVIOR_NUMERIC_SUMMARY_SQL = f"""
WITH {_METRICS}
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, min(CAST({m} AS DOUBLE)) AS min_value, "
    f"max(CAST({m} AS DOUBLE)) AS max_value, avg(CAST({m} AS DOUBLE)) AS mean_value, "
    f"CAST(count_if({m} IS NULL) AS BIGINT) AS null_count FROM metrics"
    for m in ops.METRIC_COLUMNS
)
