"""Cheap fleet-wide statistics: approximate distinct doors per day and temperature
quantiles per log family. Both are single aggregates with bounded per-group state
(HyperLogLog++ sketches and quantile summaries), so they stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.functions.sql_text import strip
from portico.sources.tables import read_logs, stack_logs

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_daily_active_doors(spark: SparkSession, root: str) -> DataFrame:
    """Exact readings and estimated distinct doors per calendar day."""
    rows = stack_logs(read_logs(spark, root), [])
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("door_id", DISTINCT_RSD).alias("active_doors"),
    )


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 10th, 50th and 90th temperature percentiles per log family."""
    rows = stack_logs(read_logs(spark, root), ["motor_temperature"]).where(
        F.col("motor_temperature").isNotNull()
    )
    q = F.percentile_approx("motor_temperature", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("log_family").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select(
        "log_family",
        "readings",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def installed_base_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Registered doors against the installed base, per country and door type.

    installed_doors sums the installed base (text stripped); registered_doors counts
    registry rows with the same stripped country id and door type; coverage is their
    ratio, null when nothing is installed. Pairs found on either side appear.
    """
    from portico.functions.text import strip_ws
    from portico.sources.tables import read_raw

    base = (
        read_raw(spark, root, "installed_base")
        .select(
            strip_ws("country_id").alias("country_id"),
            strip_ws("door_type").alias("door_type"),
            "installed_doors",
        )
        .groupBy("country_id", "door_type")
        .agg(F.sum("installed_doors").cast("bigint").alias("installed_doors"))
    )
    reg = (
        read_raw(spark, root, "doors_registry")
        .select(strip_ws("country_id").alias("country_id"), strip_ws("door_type").alias("door_type"))
        .groupBy("country_id", "door_type")
        .agg(F.count(F.lit(1)).alias("registered_doors"))
    )
    cond = base["country_id"].eqNullSafe(reg["country_id"]) & base["door_type"].eqNullSafe(reg["door_type"])
    j = base.join(reg, cond, "full").select(
        F.coalesce(base["country_id"], reg["country_id"]).alias("country_id"),
        F.coalesce(base["door_type"], reg["door_type"]).alias("door_type"),
        "installed_doors",
        "registered_doors",
    )
    inst = F.coalesce("installed_doors", F.lit(0))
    return j.select(
        "country_id",
        "door_type",
        inst.cast("bigint").alias("installed_doors"),
        F.coalesce("registered_doors", F.lit(0)).alias("registered_doors"),
        F.when(inst > 0, F.coalesce("registered_doors", F.lit(0)) / inst).alias("coverage"),
    )


INSTALLED_BASE_COVERAGE_SQL = f"""
WITH base AS (
  SELECT {strip('country_id')} AS country_id, {strip('door_type')} AS door_type,
         CAST(sum(installed_doors) AS BIGINT) AS installed_doors
  FROM installed_base GROUP BY 1, 2
), reg AS (
  SELECT {strip('country_id')} AS country_id, {strip('door_type')} AS door_type, count(*) AS registered_doors
  FROM doors_registry GROUP BY 1, 2
)
SELECT coalesce(b.country_id, r.country_id) AS country_id, coalesce(b.door_type, r.door_type) AS door_type,
       coalesce(b.installed_doors, 0) AS installed_doors, coalesce(r.registered_doors, 0) AS registered_doors,
       CASE WHEN coalesce(b.installed_doors, 0) > 0
            THEN coalesce(r.registered_doors, 0) / b.installed_doors END AS coverage
FROM base b FULL JOIN reg r ON b.country_id IS NOT DISTINCT FROM r.country_id
                          AND b.door_type IS NOT DISTINCT FROM r.door_type
"""
