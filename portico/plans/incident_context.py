"""What was going on around incidents and maintenance: readings before alerts, the last known state
of a door, and whether maintenance helped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.functions.sql_text import strip
from portico.functions.text import strip_ws
from portico.operators.timeline import Measure, largest, number, total, until
from portico.plans.ingest import (
    CLEAN_INCIDENT_EVENTS_SQL,
    CLEAN_MAINTENANCE_HISTORY_SQL,
    CLEAN_OPERATIONS_LOGS_SQL,
    clean_incident_events,
    clean_maintenance_history,
    clean_operations_logs_frame,
)
from portico.plans.service import CLOCK_RESET_BEFORE
from portico.plans.sqlgen import logs_sql
from portico.schemas import TELEMETRY_COLUMNS
from portico.sources.tables import read_logs, read_raw, stack_logs

PRECEDING_HOURS = 48
MAINTENANCE_DAYS = 30

#: The columns of a door's state, with their types.
STATE = TELEMETRY_COLUMNS[5:]

_SUMS = ["readings", "temps", "temp_sum", "stops"]


def _load() -> dict[str, Measure]:
    """Readings, those with a temperature, the sum of temperatures, and readings with an emergency stop."""
    temperature = F.col("motor_temperature")
    return {
        "readings": number(F.lit(True)),
        "temps": number(temperature.isNotNull()),
        "temp_sum": total(temperature),
        "stops": number(F.col("emergency_stop_activated") == 1),
    }


def _shifted(interval: str, column: str = "timestamp") -> Column:
    return F.col(column) + F.expr(f"INTERVAL {interval}")


def readings_in_spans(readings: DataFrame, spans: DataFrame) -> DataFrame:
    """`spans` (door_id, start, end, ...) with the readings, temps, temp_sum and stops in each, both ends included."""
    before = spans.withColumn("before", _shifted("-1 MICROSECOND", "start"))
    moments = before.select("door_id", F.explode(F.array("before", "end")).alias("timestamp"))
    known = until(readings, moments, _load()).select("door_id", "timestamp", F.struct(*_SUMS).alias("sums"))
    for moment in ("before", "end"):
        named = known.select("door_id", F.col("timestamp").alias(moment), F.col("sums").alias(f"by_{moment}"))
        before = before.join(named, ["door_id", moment], "left")

    def inside(name: str) -> Column:
        return F.coalesce(F.col(f"by_end.{name}"), F.lit(0)) - F.coalesce(F.col(f"by_before.{name}"), F.lit(0))

    return before.select(*spans.columns, *(inside(name).alias(name) for name in _SUMS))


def precursors(readings: DataFrame, incidents: DataFrame, hours: int = PRECEDING_HOURS) -> DataFrame:
    """How doors behaved before the incidents of each alert type, against how they usually do.

    Each reading counts once for every incident it precedes. Incidents without any are silent.
    """
    once = incidents.select(
        strip_ws("incident_id").alias("incident_id"),
        strip_ws("door_id").alias("door_id"),
        strip_ws("alert_type_id").alias("alert_type_id"),
        F.col("timestamp").alias("end"),
    ).where("incident_id is not null and alert_type_id is not null").dropDuplicates(["incident_id"])
    found = readings_in_spans(readings, once.withColumn("start", _shifted(f"-{hours} HOURS", "end")))
    usual = readings.groupBy("door_id").agg(*(m.of.alias(f"door_{name}") for name, m in _load().items()))
    found = found.join(usual, "door_id", "left")
    door_mean = F.col("door_temp_sum") / F.col("door_temps")
    rise = F.when(F.col("temps") > 0, F.col("temp_sum") - F.col("temps") * door_mean)
    doors = found.groupBy("alert_type_id", "door_id").agg(
        F.count("*").alias("incidents"),
        F.count_if(F.col("readings") == 0).alias("silent_incidents"),
        *(F.sum(c).alias(c) for c in ("readings", "temps", "stops")),
        F.sum(rise).alias("rise"),
        F.first("door_readings").alias("door_readings"),
        F.first("door_stops").alias("door_stops"),
    )

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.sum(part), F.sum(whole))

    return doors.groupBy("alert_type_id").agg(
        *(F.sum(c).alias(c) for c in ("incidents", "silent_incidents", "readings")),
        share("rise", "temps").alias("temp_rise"),
        share("stops", "readings").alias("stop_rate"),
        share("door_stops", "door_readings").alias("usual_stop_rate"),
    )


def alert_precursors(spark: SparkSession, root: str) -> DataFrame:
    """Readings in the 48 hours before each alert type's incidents."""
    readings = stack_logs(read_logs(spark, root), ["motor_temperature", "emergency_stop_activated"])
    return precursors(readings, read_raw(spark, root, "incident_events"))


def state_at(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each incident with the latest known value of every state column up to its moment.

    Columns are looked up by themselves. Of values known at the same moment the largest counts.
    """

    def known(name: str, kind: str) -> Column:
        there = F.col(name).isNotNull() & ~F.isnan(name) if kind == "double" else F.col(name).isNotNull()
        return F.when(there, F.struct("timestamp", name))

    measures = {name: largest(known(name, kind.simpleString())) for name, kind in STATE}
    found = until(readings, incidents, measures | {"last_reading": largest(F.col("timestamp"))})
    rows = incidents.select("incident_id", "door_id", "timestamp").join(found, ["door_id", "timestamp"], "left")
    values = (F.col(f"{name}.{name}").alias(name) for name, _ in STATE)
    return rows.select("incident_id", "door_id", "timestamp", "last_reading", *values)


def _in_use(readings: DataFrame) -> DataFrame:
    """Readings whose clock had been set."""
    return readings.where(F.col("timestamp") >= F.lit(CLOCK_RESET_BEFORE).cast("timestamp_ntz"))


def incident_sensor_state(spark: SparkSession, root: str) -> DataFrame:
    """The last known state of the door at each incident."""
    return state_at(_in_use(clean_operations_logs_frame(spark, root)), clean_incident_events(spark, root))


def effect_of_maintenance(readings: DataFrame, incidents: DataFrame, maintenance: DataFrame, days: int = MAINTENANCE_DAYS) -> DataFrame:
    """Doors before and after their last maintenance, by its type.

    Only doors count whose whole time before and after lies within that of the incidents.
    """
    first, last = incidents.agg(F.min("timestamp"), F.max("timestamp")).first()
    date = "last_maintenance_date"
    spans = maintenance.select("door_id", "maintenance_type", F.explode(F.array(F.lit(-days), F.lit(0))).alias("from"), date)
    moved = F.col(date) + F.make_dt_interval(F.col("from"))
    spans = spans.select("door_id", "maintenance_type", (F.col("from") == 0).alias("after"), date, moved.alias("start"))
    spans = spans.withColumn("end", _shifted(f"{days} DAYS", "start") - F.expr("INTERVAL 1 MICROSECOND"))
    whole = (_shifted(f"-{days} DAYS", date) >= F.lit(first)) & (_shifted(f"{days} DAYS", date) <= F.lit(last))
    spans = spans.where(whole)
    inside = F.col("timestamp").between(F.col("start"), F.col("end"))
    counts = spans.join(incidents.select("door_id", "timestamp", "incident_id"), "door_id").where(inside)
    counts = counts.groupBy("door_id", "after").agg(F.count_distinct("incident_id").alias("incidents"))
    found = readings_in_spans(readings, spans).join(counts, ["door_id", "after"], "left")
    side = {"before": ~F.col("after"), "after": F.col("after")}
    doors = found.groupBy("maintenance_type", "door_id").agg(
        *(F.sum(F.when(own, F.coalesce("incidents", F.lit(0)))).alias(f"incidents_{name}") for name, own in side.items()),
        *(F.max(F.when(own, F.try_divide("temp_sum", "temps"))).alias(f"temp_{name}") for name, own in side.items()),
        *(F.max(F.when(own, F.try_divide("stops", "readings"))).alias(f"stop_rate_{name}") for name, own in side.items()),
    )
    return doors.groupBy("maintenance_type").agg(
        F.count("*").alias("doors"),
        F.sum("incidents_before").alias("incidents_before"),
        F.sum("incidents_after").alias("incidents_after"),
        F.avg(F.col("temp_after") - F.col("temp_before")).alias("temp_change"),
        F.avg(F.col("stop_rate_after") - F.col("stop_rate_before")).alias("stop_rate_change"),
    )


def maintenance_effect(spark: SparkSession, root: str) -> DataFrame:
    """Incidents, temperature and emergency stops in the 30 days before and after maintenance."""
    return effect_of_maintenance(
        clean_operations_logs_frame(spark, root), clean_incident_events(spark, root), clean_maintenance_history(spark, root)
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

ALERT_PRECURSORS_SQL = f"""
WITH r AS ({logs_sql(["motor_temperature", "emergency_stop_activated"])}),
i AS (SELECT DISTINCT {strip('incident_id')} AS incident_id, {strip('door_id')} AS door_id, {strip('alert_type_id')} AS alert_type_id,
  "timestamp" AS t FROM incident_events),
usual AS (SELECT door_id, avg(motor_temperature) AS temp, count(*) AS n, count_if(emergency_stop_activated = 1) AS stops FROM r GROUP BY 1),
p AS (SELECT i.*, r.door_id AS found, r.motor_temperature - u.temp AS rise, r.emergency_stop_activated AS stop
  FROM i LEFT JOIN r ON r.door_id = i.door_id AND r."timestamp" BETWEEN i.t - INTERVAL {PRECEDING_HOURS} HOUR AND i.t
  LEFT JOIN usual u ON u.door_id = i.door_id),
d AS (SELECT DISTINCT alert_type_id, door_id FROM i)
SELECT alert_type_id, count(DISTINCT incident_id) AS incidents,
  count(DISTINCT CASE WHEN found IS NULL THEN incident_id END) AS silent_incidents, count(found) AS readings,
  avg(rise) AS temp_rise, count_if(stop = 1) / nullif(count(found), 0) AS stop_rate,
  (SELECT sum(stops) / sum(n) FROM d JOIN usual USING (door_id) WHERE d.alert_type_id = p.alert_type_id) AS usual_stop_rate
FROM p GROUP BY alert_type_id
"""

_STATE_SQL = ",\n  ".join(
    f"""(SELECT {name} FROM r WHERE r.door_id = i.door_id AND r."timestamp" <= i."timestamp" AND {name} IS NOT NULL
    {f"AND NOT isnan({name})" if kind.simpleString() == "double" else ""} ORDER BY r."timestamp" DESC, {name} DESC LIMIT 1) AS {name}"""
    for name, kind in STATE
)

INCIDENT_SENSOR_STATE_SQL = f"""
WITH r AS (SELECT * FROM ({CLEAN_OPERATIONS_LOGS_SQL}) WHERE "timestamp" >= TIMESTAMP '{CLOCK_RESET_BEFORE}'),
i AS ({CLEAN_INCIDENT_EVENTS_SQL})
SELECT incident_id, door_id, "timestamp",
  (SELECT max("timestamp") FROM r WHERE r.door_id = i.door_id AND r."timestamp" <= i."timestamp") AS last_reading,
  {_STATE_SQL}
FROM i
"""

MAINTENANCE_EFFECT_SQL = f"""
WITH r AS ({CLEAN_OPERATIONS_LOGS_SQL}), i AS ({CLEAN_INCIDENT_EVENTS_SQL}), m AS ({CLEAN_MAINTENANCE_HISTORY_SQL}),
k AS (SELECT door_id, maintenance_type, last_maintenance_date AS served, INTERVAL {MAINTENANCE_DAYS} DAY AS width FROM m
  WHERE served - width >= (SELECT min("timestamp") FROM i) AND served + width <= (SELECT max("timestamp") FROM i)),
s AS (SELECT door_id, "timestamp" >= served AS later, avg(motor_temperature) AS temp,
    count_if(emergency_stop_activated = 1) / count(*) AS stops
  FROM k JOIN r USING (door_id) WHERE "timestamp" >= served - width AND "timestamp" < served + width GROUP BY 1, 2),
c AS (SELECT a.door_id, a.temp - b.temp AS temp, a.stops - b.stops AS stops
  FROM s a JOIN s b ON a.door_id = b.door_id AND a.later AND NOT b.later),
n AS (SELECT door_id, count(DISTINCT CASE WHEN "timestamp" < served THEN incident_id END) AS n_before,
    count(DISTINCT CASE WHEN "timestamp" >= served THEN incident_id END) AS n_after
  FROM k JOIN i USING (door_id) WHERE "timestamp" >= served - width AND "timestamp" < served + width GROUP BY 1)
SELECT maintenance_type, count(*) AS doors, CAST(coalesce(sum(n_before), 0) AS BIGINT) AS incidents_before,
  CAST(coalesce(sum(n_after), 0) AS BIGINT) AS incidents_after, avg(c.temp) AS temp_change, avg(c.stops) AS stop_rate_change
FROM k LEFT JOIN n USING (door_id) LEFT JOIN c USING (door_id) GROUP BY 1
"""
