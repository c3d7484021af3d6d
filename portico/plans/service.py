"""What maintenance planners ask about doors: silent stretches, waits between incidents, and a
dossier of every registered door."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portico.functions.bands import DEFAULT_TYPE, TYPE_BY_PREFIX, type_from_prefix
from portico.functions.sql_text import strip
from portico.functions.text import strip_ws
from portico.operators.intervals import incident_gaps
from portico.plans.behavior import DOOR_BEHAVIOR_METRICS_SQL, behavior_metrics_frame
from portico.plans.time_to_failure import INCIDENT_GAPS_SQL
from portico.schemas import LOG_TABLES
from portico.sources.tables import read_logs, read_raw, stack_logs

#: Hours without a reading after which the failure model has nothing to score a door by.
SILENT_HOURS = 48
#: Controllers whose clock was reset report times before this one.
CLOCK_RESET_BEFORE = "2001-01-01"


def find_outages(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Stretches of over 48 hours in which a door sent nothing, with the incidents in them.

    A gap that long never lies within one day, so the first and last reading of each door and
    day are all that is compared: a busy door is reduced before any row moves.
    """
    days = (
        readings.where(F.col("timestamp") >= F.lit(CLOCK_RESET_BEFORE).cast("timestamp_ntz"))
        .groupBy("door_id", F.to_date("timestamp").alias("day"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    latest = days.agg(F.max("last")).scalar()
    following = F.lead("first").over(Window.partitionBy("door_id").orderBy("day"))
    hours = F.timestamp_diff("MICROSECOND", F.col("silent_from"), F.coalesce("silent_until", latest)) / F.lit(3.6e9)
    outages = (
        days.select("door_id", F.col("last").alias("silent_from"), following.alias("silent_until"))
        .withColumn("hours", hours)
        .where(F.col("hours") > SILENT_HOURS)
    )
    # A door has at most one outage for every two days, and an incident lies in one of them.
    spans = outages.groupBy("door_id").agg(F.collect_list(F.struct("silent_from", "silent_until")).alias("spans"))

    def holds(span: Column) -> Column:
        before_end = span["silent_until"].isNull() | (F.col("timestamp") < span["silent_until"])
        return (F.col("timestamp") > span["silent_from"]) & before_end

    inside = (
        incidents.select(strip_ws("door_id").alias("door_id"), "timestamp", "incident_id")
        .join(spans, "door_id")
        .select("door_id", "incident_id", F.explode(F.filter("spans", holds)).alias("span"))
        .groupBy("door_id", F.col("span.silent_from").alias("silent_from"))
        .agg(F.count_distinct("incident_id").alias("incidents"))
    )
    return outages.join(inside, ["door_id", "silent_from"], "left").select(
        "door_id", "silent_from", "silent_until", "hours", F.coalesce("incidents", F.lit(0)).alias("incidents")
    )


def telemetry_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch in which a door was silent for over 48 hours."""
    return find_outages(stack_logs(read_logs(spark, root), []), read_raw(spark, root, "incident_events"))


def survival_curve(gaps: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per door type, of staying free of a new incident for some days.

    `gaps` has a row per incident with the door's next one. The wait after a door's last
    incident is still open and counts as long as it has been observed.
    """
    end = F.coalesce("next_timestamp", gaps.agg(F.max("timestamp")).scalar())
    day = F.floor(F.timestamp_diff("MICROSECOND", F.col("timestamp"), end) / F.lit(86_400_000_000)).cast("int")
    waits = gaps.groupBy(type_from_prefix(F.col("door_id")).alias("door_type"), day.alias("day")).agg(
        F.count("*").alias("waits"), F.count("next_timestamp").alias("events")
    )
    by_day = Window.partitionBy("door_type").orderBy("day")
    at_risk = F.sum("waits").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stays = 1 - F.col("events") / F.col("at_risk")
    survival = F.product(stays).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = waits.withColumn("at_risk", at_risk).withColumn("survival", survival)
    return curve.where("events > 0").select("door_type", "day", "at_risk", "events", "survival")


def incident_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of doors without a new incident some days after the last one, per door type."""
    return survival_curve(incident_gaps(read_raw(spark, root, "incident_events")))


def _stripped(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({c: strip_ws(c) for c in columns})


def _lookup(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key, text stripped; of rows that share a key the smallest values stay."""
    text = [c for c, kind in df.select(*keys, *values).dtypes if kind == "string"]
    return _stripped(df, *text).groupBy(*keys).agg(F.min(F.struct(*values)).alias("v")).select(*keys, "v.*")


def fitting_risk_factors(doors: DataFrame, factors: DataFrame) -> DataFrame:
    """The ids of the risk factors that fit each door type and usage scenario of `doors`.

    A factor without a type or scenario fits all of them. Each pair is looked up with either
    part left out, which makes this a join on equal keys.
    """
    kind, use = F.col("door_type"), F.col("usage_scenario")
    none = F.lit(None).cast("string")
    keys = [F.struct(k.alias("k"), u.alias("u")) for k in (kind, none) for u in (use, none)]
    pairs = doors.select(kind, use).distinct()
    tried = pairs.select(kind, use, F.explode(F.array_distinct(F.array(*keys))).alias("key"))
    own = factors.select(strip_ws("risk_factor_id").alias("id"), strip_ws("door_type").alias("k"), strip_ws("usage_scenario").alias("u"))
    fits = tried["key.k"].eqNullSafe(own["k"]) & tried["key.u"].eqNullSafe(own["u"])
    return tried.join(own, fits).groupBy("door_type", "usage_scenario").agg(F.sort_array(F.collect_set("id")).alias("risk_factor_ids"))


def incident_counts(incidents: DataFrame, alert_types: DataFrame) -> DataFrame:
    """Incidents per door, those of high technical severity, and those that concern safety."""
    kinds = _lookup(alert_types, ["alert_type_id"], ["technical_severity", "safety_related"])
    once = _stripped(incidents.select("door_id", "incident_id", "alert_type_id"), "door_id", "alert_type_id")
    high, safety = F.lower("technical_severity") == "high", F.lower("safety_related") == "yes"
    once = once.where("incident_id is not null").join(kinds, "alert_type_id", "left").groupBy("door_id", "incident_id")
    flags = once.agg(F.max(high).alias("high"), F.max(safety).alias("safety"))
    return flags.groupBy("door_id").agg(
        F.count("*").alias("incidents"),
        F.count_if("high").alias("high_severity_incidents"),
        F.count_if("safety").alias("safety_incidents"),
    )


def door_service_dossier(spark: SparkSession, root: str) -> DataFrame:
    """Criticality, load, risk factors, incidents and last maintenance of every registered door."""
    raw = {name: read_raw(spark, root, name) for name in (
        "doors_registry", "context_criticality", "door_type_usage_catalog", "risk_factors", "incident_events", "alert_types", "maintenance_history",
    )}
    use = ["door_type", "usage_scenario", "installation_environment"]
    doors = _stripped(raw["doors_registry"], "door_id", "context_criticality_id", *use)
    load = behavior_metrics_frame(spark, root).select("door_id", F.col("avg_cycles_per_day").cast("double").alias("cycles"))
    factors = fitting_risk_factors(doors, raw["risk_factors"]).withColumnsRenamed({"door_type": "k", "usage_scenario": "u"})
    joined = reduce(
        lambda left, right: left.join(right[0], right[1], "left"),
        [
            (_lookup(raw["context_criticality"], ["context_criticality_id"], ["criticality_level", "sla_category"]), "context_criticality_id"),
            (_lookup(raw["door_type_usage_catalog"], use, ["maintenance_intensity", "estimated_cycles_day"]), use),
            (load, "door_id"),
            (incident_counts(raw["incident_events"], raw["alert_types"]), "door_id"),
            (_lookup(raw["maintenance_history"], ["door_id"], ["last_maintenance_date"]), "door_id"),
        ],
        doors.select("door_id", "context_criticality_id", *use),
    )
    joined = joined.join(factors, F.col("door_type").eqNullSafe(F.col("k")) & F.col("usage_scenario").eqNullSafe(F.col("u")), "left")
    return joined.select(
        "door_id",
        "criticality_level",
        "sla_category",
        "maintenance_intensity",
        "estimated_cycles_day",
        F.when(F.col("estimated_cycles_day") != 0, F.col("cycles") / F.col("estimated_cycles_day")).alias("load_ratio"),
        F.coalesce("risk_factor_ids", F.array().cast("array<string>")).alias("risk_factor_ids"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("incidents", "high_severity_incidents", "safety_incidents")),
        "last_maintenance_date",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_READINGS = " UNION ALL ".join(f'SELECT {strip("door_id")} AS door_id, "timestamp" AS t FROM {t}' for t in LOG_TABLES.values())

TELEMETRY_OUTAGES_SQL = f"""
WITH r AS (SELECT * FROM ({_READINGS}) WHERE door_id IS NOT NULL AND t >= TIMESTAMP '{CLOCK_RESET_BEFORE}'),
s AS (SELECT door_id, t AS silent_from, lead(t) OVER (PARTITION BY door_id ORDER BY t) AS silent_until FROM r),
h AS (SELECT *, date_diff('microsecond', silent_from, coalesce(silent_until, (SELECT max(t) FROM r))) / 3.6e9 AS hours FROM s)
SELECT door_id, silent_from, silent_until, hours,
  (SELECT count(DISTINCT incident_id) FROM incident_events i WHERE {strip('i.door_id')} = h.door_id
     AND i."timestamp" > silent_from AND (silent_until IS NULL OR i."timestamp" < silent_until)) AS incidents
FROM h WHERE hours > {SILENT_HOURS}
"""

_TYPES = " ".join(f"WHEN starts_with(door_id, '{p}') THEN '{t}'" for p, t in TYPE_BY_PREFIX.items())

INCIDENT_SURVIVAL_CURVE_SQL = f"""
WITH g AS ({INCIDENT_GAPS_SQL}),
w AS (SELECT CASE {_TYPES} ELSE '{DEFAULT_TYPE}' END AS door_type, next_timestamp IS NOT NULL AS ended,
  CAST(floor(date_diff('microsecond', "timestamp", coalesce(next_timestamp, (SELECT max("timestamp") FROM g))) / 8.64e10) AS INTEGER) AS day FROM g),
e AS (SELECT door_type, day, count(*) AS events FROM w WHERE ended GROUP BY ALL),
n AS (SELECT e.*, (SELECT count(*) FROM w WHERE w.door_type = e.door_type AND w.day >= e.day) AS at_risk FROM e)
SELECT door_type, day, at_risk, events,
  (SELECT product(1 - m.events / m.at_risk) FROM n m WHERE m.door_type = n.door_type AND m.day <= n.day) AS survival
FROM n
"""

DOOR_SERVICE_DOSSIER_SQL = f"""
WITH d AS (SELECT {strip('door_id')} AS door_id, {strip('door_type')} AS door_type, {strip('usage_scenario')} AS usage_scenario,
  {strip('installation_environment')} AS environment, {strip('context_criticality_id')} AS cid FROM doors_registry),
b AS ({DOOR_BEHAVIOR_METRICS_SQL}),
i AS (SELECT DISTINCT incident_id, {strip('door_id')} AS door_id, lower({strip('a.technical_severity')}) AS severity,
  lower({strip('a.safety_related')}) AS safety
  FROM incident_events e LEFT JOIN alert_types a ON {strip('a.alert_type_id')} = {strip('e.alert_type_id')})
SELECT d.door_id, {strip('c.criticality_level')} AS criticality_level, {strip('c.sla_category')} AS sla_category,
  {strip('u.maintenance_intensity')} AS maintenance_intensity, u.estimated_cycles_day,
  CAST(b.avg_cycles_per_day AS DOUBLE) / nullif(u.estimated_cycles_day, 0) AS load_ratio,
  coalesce((SELECT list(risk_factor_id ORDER BY risk_factor_id) FROM risk_factors f
    WHERE (f.door_type IS NULL OR {strip('f.door_type')} = d.door_type)
      AND (f.usage_scenario IS NULL OR {strip('f.usage_scenario')} = d.usage_scenario)), []) AS risk_factor_ids,
  (SELECT count(DISTINCT incident_id) FROM i WHERE i.door_id = d.door_id) AS incidents,
  (SELECT count(DISTINCT incident_id) FROM i WHERE i.door_id = d.door_id AND severity = 'high') AS high_severity_incidents,
  (SELECT count(DISTINCT incident_id) FROM i WHERE i.door_id = d.door_id AND safety = 'yes') AS safety_incidents,
  m.last_maintenance_date
FROM d LEFT JOIN context_criticality c ON {strip('c.context_criticality_id')} = d.cid
LEFT JOIN door_type_usage_catalog u ON {strip('u.door_type')} = d.door_type AND {strip('u.usage_scenario')} = d.usage_scenario
  AND {strip('u.installation_environment')} = d.environment
LEFT JOIN b ON b.door_id = d.door_id
LEFT JOIN maintenance_history m ON {strip('m.door_id')} = d.door_id
"""
