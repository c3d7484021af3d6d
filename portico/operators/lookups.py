"""Joins of door facts to the registry and the fixed-size lookups.

How to join is left to the planner, which broadcasts a table only while its measured size is
under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.functions.text import strip_ws
from portico.sources.tables import stack_logs

DOOR_TYPES = {
    "ecoline_pedestrian": "ECOline Pedestrian",
    "rollfast_industrial_300": "ROLLfast Industrial 300",
    "ecoline_home": "ECOline Home",
}


def registry_type_pivot(registry: DataFrame) -> DataFrame:
    t = strip_ws("door_type")
    counts = [F.count_if(t == F.lit(v)).alias(k) for k, v in DOOR_TYPES.items()]
    return (
        registry.groupBy(strip_ws("country_name").alias("country_name"))
        .agg(*counts, F.count(F.lit(1)).alias("total_doors"))
        .orderBy(F.desc("total_doors"), F.asc_nulls_last("country_name"))
    )


def door_context_trace(pedestrian: DataFrame, registry: DataFrame, criticality: DataFrame) -> DataFrame:
    """Pedestrian readings with environment, criticality and service level (name join)."""
    ctx = criticality.select(
        strip_ws("environment_type").alias("installation_environment"),
        strip_ws("criticality_level").alias("criticality_level"),
        strip_ws("sla_category").alias("sla_category"),
    )
    doors = registry.select(
        strip_ws("door_id").alias("door_id"),
        strip_ws("installation_environment").alias("installation_environment"),
    ).join(ctx, "installation_environment", "inner")
    rows = stack_logs({"pedestrian": pedestrian}, [], families=["pedestrian"])
    return rows.join(doors, "door_id", "inner").select(
        F.col("timestamp").alias("log_timestamp"),
        "door_id",
        "installation_environment",
        "criticality_level",
        "sla_category",
    )


def door_context_by_id(registry: DataFrame, criticality: DataFrame) -> DataFrame:
    """Every registered door with its criticality through the criticality id."""
    ctx = criticality.select(
        strip_ws("context_criticality_id").alias("_cid"),
        strip_ws("environment_type").alias("environment_type"),
        strip_ws("criticality_level").alias("criticality_level"),
        strip_ws("sla_category").alias("sla_category"),
    )
    reg = registry.select(
        "door_id",
        strip_ws("installation_environment").alias("installation_environment"),
        strip_ws("context_criticality_id").alias("_cid"),
    )
    env, typ = F.col("installation_environment"), F.col("environment_type")
    return reg.join(ctx, "_cid", "left").select(
        "door_id",
        "installation_environment",
        "environment_type",
        "criticality_level",
        "sla_category",
        F.when(env.isNotNull() & typ.isNotNull(), env == typ).alias("names_agree"),
    )


def incidents_by_alert_type(incidents: DataFrame, alert_types: DataFrame) -> DataFrame:
    inc = incidents.select(
        "incident_id",
        strip_ws("alert_type_id").alias("alert_type_id"),
        strip_ws("door_id").alias("door_id"),
    ).where(F.col("alert_type_id").isNotNull())
    per = inc.groupBy("alert_type_id").agg(
        F.count_distinct("incident_id").alias("incidents"),
        F.count_distinct("door_id").alias("doors"),
    )
    at = alert_types.select(
        strip_ws("alert_type_id").alias("alert_type_id"),
        strip_ws("alert_type").alias("alert_type"),
        strip_ws("technical_severity").alias("technical_severity"),
    )
    return per.join(at, "alert_type_id", "left").select(
        "alert_type_id", "alert_type", "technical_severity", "incidents", "doors"
    )
