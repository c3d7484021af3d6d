"""Per-door usage and thermal behaviour from the operation logs.

Everything here is a hash aggregate with partial (map-side) aggregation, so a door
that holds a large share of the rows is pre-reduced in every task before the shuffle
and never lands whole in one task. The door-level profile is built from a daily
profile that carries counts, sums and second moments, so the logs are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from portico.functions.flags import any_flag_equals_one
from portico.functions.numeric import exact_units, mean_half_even, merged_stddev, moments, ratio_half_up, round_half_even
from portico.schemas import BEHAVIOR_FLAGS, LOG_FAMILIES
from portico.sources.tables import command_is_open, stack_logs

METRIC_COLUMNS = [
    "avg_cycles_per_day",
    "peak_usage_cycles",
    "avg_motor_temp",
    "temp_variability",
    "sensor_activation_rate",
]

METRIC_TYPES = {
    "avg_cycles_per_day": DecimalType(8, 1),
    "peak_usage_cycles": DecimalType(8, 1),
    "avg_motor_temp": DecimalType(5, 1),
    "temp_variability": DecimalType(5, 2),
    "sensor_activation_rate": DecimalType(5, 3),
}


def behavior_rows(logs: dict[str, DataFrame]) -> DataFrame:
    """Stacked log rows with the columns the behaviour metrics need."""
    extra = {
        fam: {"sensor_hit": any_flag_equals_one(BEHAVIOR_FLAGS[fam])} for fam in LOG_FAMILIES
    }
    rows = stack_logs(logs, ["motor_command", "motor_temperature"], extra=extra)
    return rows.select(
        "log_family",
        "door_id",
        F.to_date("timestamp").alias("day"),
        command_is_open().alias("is_open"),
        "motor_temperature",
        "sensor_hit",
    )


def daily_profile(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per (log_family, door_id, day) with counts and temperature moments."""
    t = F.col("motor_temperature")
    return (
        behavior_rows(logs)
        .groupBy("log_family", "door_id", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("is_open")).alias("cycles"),
            F.count(t).alias("temp_n"),
            F.sum(t).alias("temp_sum"),
            F.sum(exact_units(t)).alias("temp_units"),
            moments(t).alias("temp_moments"),
            F.count_if(F.col("sensor_hit")).alias("sensor_rows"),
        )
    )


def daily_door_cycles(logs: dict[str, DataFrame]) -> DataFrame:
    return (
        behavior_rows(logs)
        .groupBy("log_family", "door_id", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_open")).alias("cycles"))
    )


def door_cycle_rollup(daily: DataFrame) -> DataFrame:
    """Totals over the logged days of each door (days without rows never appear)."""
    return daily.groupBy("log_family", "door_id").agg(
        F.sum("cycles").cast("bigint").alias("total_cycles"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("cycles").cast("bigint").alias("peak_day_cycles"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def door_profile(daily: DataFrame) -> DataFrame:
    """Door-level counts and temperature mean / sample deviation merged from the days.

    The deviation merges the days' moments, which needs no second pass over the rows.
    """
    prof = daily.groupBy("log_family", "door_id").agg(
        F.sum("cycles").alias("total_cycles"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("cycles").alias("peak_cycles"),
        F.sum("rows").alias("total_rows"),
        F.sum("sensor_rows").alias("sensor_rows"),
        F.sum("temp_n").alias("temp_n"),
        F.sum("temp_sum").alias("temp_sum"),
        F.sum("temp_units").alias("temp_units"),
        F.collect_list("temp_moments").alias("temp_moments"),
    )
    n, s = F.col("temp_n"), F.col("temp_sum")
    return prof.select(
        "log_family",
        "door_id",
        "total_cycles",
        "active_days",
        "peak_cycles",
        "total_rows",
        "sensor_rows",
        "temp_n",
        "temp_units",
        F.when(n > 0, s / n).alias("temp_mean"),
        merged_stddev(F.col("temp_moments")).alias("temp_stddev"),
    )


def door_sensor_stats(logs: dict[str, DataFrame]) -> DataFrame:
    t = F.col("motor_temperature")
    return (
        behavior_rows(logs)
        .groupBy("log_family", "door_id")
        .agg(
            F.count(t).alias("temp_readings"),
            F.avg(t).alias("avg_motor_temp"),
            F.stddev_samp(t).alias("temp_stddev"),
            F.count_if(F.col("sensor_hit")).alias("sensor_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        )
    )


def behavior_metrics(logs: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    """Five rounded metrics per (log, door), enriched with registry environment and type.

    A door found in two logs gives two rows; the writer rejects that before storing.
    """
    prof = door_profile(daily_profile(logs))
    metrics = prof.select(
        "door_id",
        ratio_half_up("total_cycles", "active_days", 1)
        .cast(METRIC_TYPES["avg_cycles_per_day"])
        .alias("avg_cycles_per_day"),
        F.col("peak_cycles").cast(METRIC_TYPES["peak_usage_cycles"]).alias("peak_usage_cycles"),
        mean_half_even("temp_units", "temp_n", 1)
        .cast(METRIC_TYPES["avg_motor_temp"])
        .alias("avg_motor_temp"),
        round_half_even(F.col("temp_stddev"), 2)
        .cast(METRIC_TYPES["temp_variability"])
        .alias("temp_variability"),
        ratio_half_up("sensor_rows", "total_rows", 3)
        .cast(METRIC_TYPES["sensor_activation_rate"])
        .alias("sensor_activation_rate"),
    )
    reg = registry.select(
        "door_id", F.col("installation_environment").alias("environment"), "door_type"
    )
    return metrics.join(reg, "door_id", "left")


def behavior_metrics_quality(metrics: DataFrame, registry: DataFrame) -> DataFrame:
    spark = metrics.sparkSession
    metrics = metrics.persist()
    reg_ids = registry.select("door_id").distinct().withColumn("_reg", F.lit(True))
    m = metrics.join(reg_ids, "door_id", "left").agg(
        F.count(F.lit(1)).alias("metric_rows"),
        F.count_if(F.col("_reg").isNull()).alias("unregistered_doors"),
    ).first()
    dup = (
        metrics.groupBy("door_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)))
        .first()[0]
    )
    # Every stripped door id with a timestamp gives at least one metric row, so the
    # distinct logged doors are the distinct metric doors (no second scan of the logs).
    logged = metrics.select("door_id").distinct().count()
    row = (m["metric_rows"], int(dup), m["unregistered_doors"], logged, logged - m["metric_rows"])
    return spark.createDataFrame(
        [row],
        "metric_rows bigint, duplicate_surplus bigint, unregistered_doors bigint, "
        "distinct_logged_doors bigint, coverage_gap bigint",
    )


def logged_door_activity(logs: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    rows = stack_logs(logs, [])
    per = rows.groupBy("door_id").agg(
        F.count_distinct("log_family").cast("int").alias("logs"),
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    reg = registry.select("door_id").distinct().withColumn("_reg", F.lit(True))
    return per.join(reg, "door_id", "left").select(
        "door_id",
        "logs",
        "readings",
        "first_seen",
        "last_seen",
        F.coalesce(F.col("_reg"), F.lit(False)).alias("registered"),
    )


def unregistered_logged_doors(logs: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    rows = stack_logs(logs, [])
    per = rows.groupBy("log_family", "door_id").agg(F.count(F.lit(1)).alias("readings"))
    reg = registry.where(F.col("door_id").isNotNull()).select("door_id")
    return per.join(reg, "door_id", "left_anti").select("log_family", "door_id", "readings")


def behavior_category_counts(metrics: DataFrame) -> DataFrame:
    parts = [
        metrics.select(
            F.lit(dim).alias("dimension"),
            F.coalesce(F.col(col), F.lit("(NULL)")).alias("value"),
        )
        for dim, col in (("environment", "environment"), ("door_type", "door_type"))
    ]
    both = parts[0].unionByName(parts[1])
    return (
        both.groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("doors"))
        .orderBy("dimension", "value")
    )


def behavior_numeric_summary(metrics: DataFrame) -> DataFrame:
    aggs = []
    for m in METRIC_COLUMNS:
        v = F.col(m).cast("double")
        aggs += [
            F.min(v).alias(f"{m}__min"),
            F.max(v).alias(f"{m}__max"),
            F.avg(v).alias(f"{m}__mean"),
            F.count_if(v.isNull()).alias(f"{m}__nulls"),
        ]
    wide = metrics.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.col(f"{m}__min").alias("min_value"),
                    F.col(f"{m}__max").alias("max_value"),
                    F.col(f"{m}__mean").alias("mean_value"),
                    F.col(f"{m}__nulls").alias("null_count"),
                )
                for m in METRIC_COLUMNS
            ]
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")
