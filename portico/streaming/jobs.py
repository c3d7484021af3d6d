"""Continuous versions of the per-door counters and the incident enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.functions.flags import any_flag_equals_one
from portico.functions.numeric import nan_to_null
from portico.functions.text import strip_ws
from portico.plans.context import default_warehouse
from portico.schemas import BEHAVIOR_FLAGS, LOG_FAMILIES, LOG_TABLES
from portico.sources.tables import command_is_open, read_raw, read_raw_stream
from portico.sources.warehouse import Warehouse

def log_stream(spark: SparkSession, root: str, columns: Sequence[str], max_files: int | None = None) -> DataFrame:
    """The three logs as one stream: log_family, timestamp, stripped door_id, columns
    and sensor_hit (any of the log's own flags equal to 1)."""
    parts = []
    for fam in LOG_FAMILIES:
        s = read_raw_stream(spark, root, LOG_TABLES[fam], max_files)
        present = set(s.columns)
        cols = [F.lit(fam).alias("log_family"), F.col("timestamp"), strip_ws("door_id").alias("door_id")]
        for c in columns:
            if c in present:
                col = nan_to_null(c) if c == "motor_temperature" else F.col(c)
                cols.append(col.alias(c))
            else:
                cols.append(F.lit(None).alias(c))
        cols.append(any_flag_equals_one(BEHAVIOR_FLAGS[fam]).alias("sensor_hit"))
        parts.append(
            s.where(F.col("timestamp").isNotNull() & F.col("door_id").isNotNull()).select(*cols)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_batch(wh: Warehouse, table: str, rows: DataFrame, batch_id: int) -> None:
    """Store a micro-batch's rows under its id, so a replayed batch overwrites itself."""
    rows.write.mode("overwrite").parquet(f"{wh.path(table)}/batch={batch_id}")


def _run(query_builder, checkpoint: str, continuous: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    if continuous:
        return writer.start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def streaming_daily_door_cycles(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    *,
    continuous: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Per (log family, door, day) rows and openings, kept up to date as rows stream in.

    Each micro-batch's counts are stored under its id, and a day is the sum of its batches, so a
    late row updates its day, and a write that breaks off is replaced when its batch is repeated.
    """
    wh = Warehouse(spark, warehouse or default_warehouse(spark, "stream-cycles"))
    table, key = "daily_door_cycles", ["log_family", "door_id", "day"]
    rows = log_stream(spark, root, ["motor_command"], max_files).withColumn("day", F.to_date("timestamp"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = {"rows": F.count("*"), "cycles": F.count_if(command_is_open())}
        write_batch(wh, table, batch.groupBy(*key).agg(*(c.alias(name) for name, c in counts.items())), batch_id)

    q = _run(rows.writeStream.foreachBatch(sink), wh.path(f"_checkpoints/{table}"), continuous)
    if continuous:
        return q
    return spark.read.parquet(wh.path(table)).groupBy(*key).agg(F.sum("rows").alias("rows"), F.sum("cycles").alias("cycles"))


def door_health(parts: DataFrame) -> DataFrame:
    """Sum the batches' partial totals to one row per door."""
    totals = parts.groupBy("door_id").agg(
        *(F.sum(c).alias(c) for c in ("readings", "temps", "temp_sum", "emergency_stops", "sensor_rows")),
        *(F.max(c).alias(c) for c in ("max_motor_temp", "last_seen")),
    )
    mean = F.try_divide("temp_sum", "temps").alias("avg_motor_temp")
    return totals.select("door_id", "readings", mean, "max_motor_temp", "emergency_stops", "sensor_rows", "last_seen")


def streaming_door_health(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    *,
    continuous: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Running per-door readings, temperature, emergency stops, sensor rows and last seen.

    Stored like the daily cycles: no door's total is ever rewritten.
    """
    wh = Warehouse(spark, warehouse or default_warehouse(spark, "stream-health"))
    table, t = "door_health", F.col("motor_temperature")
    rows = log_stream(spark, root, ["motor_temperature", "emergency_stop_activated"], max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("door_id").agg(
            F.count("*").alias("readings"),
            F.count(t).alias("temps"),
            F.sum(t).alias("temp_sum"),
            F.max(t).alias("max_motor_temp"),
            F.count_if(F.col("emergency_stop_activated") == 1).alias("emergency_stops"),
            F.count_if(F.col("sensor_hit")).alias("sensor_rows"),
            F.max("timestamp").alias("last_seen"),
        )
        write_batch(wh, table, totals, batch_id)

    q = _run(rows.writeStream.foreachBatch(sink), wh.path(f"_checkpoints/{table}"), continuous)
    return q if continuous else door_health(spark.read.parquet(wh.path(table)))


def hourly_load(parts: DataFrame) -> DataFrame:
    """Sum the batches' partial counts to one row per door and window."""
    hour = F.expr("INTERVAL 1 HOUR")
    total = parts.groupBy("door_id", "window_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("openings").alias("openings"),
        F.max("max_motor_temp").alias("max_motor_temp"),
    )
    end = (F.col("window_start") + hour).alias("window_end")
    return total.select("door_id", "window_start", end, "readings", "openings", "max_motor_temp")


def publish_windows(wh: Warehouse, table: str, batch_id: int, lateness: str = "3 days") -> None:
    """Publish the windows that have closed since the last batch, and closed ones that this batch corrects.

    A window closes `lateness` after its end, by the latest window seen. Each batch's windows are
    published under its id with all their readings so far, so repeating a batch changes nothing.
    """
    parts = wh.spark.read.parquet(wh.path(table)).where(F.col("batch") <= batch_id)
    new = F.col("batch") == batch_id
    latest, before = parts.agg(F.max("window_start"), F.max(F.when(~new, F.col("window_start")))).first()
    if latest is None:
        return
    settled = F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}")
    was_open = F.lit(before is None) | (settled > F.lit(before).cast("timestamp_ntz"))
    closed = parts.where(settled <= F.lit(latest).cast("timestamp_ntz"))
    changed = closed.where(new | was_open).select("door_id", "window_start").distinct()
    write_batch(wh, f"{table}_published", hourly_load(closed.join(changed, ["door_id", "window_start"], "left_semi")), batch_id)


def published_windows(wh: Warehouse, table: str = "hourly_door_load") -> DataFrame:
    """The closed windows, each as last published."""
    rows = wh.spark.read.parquet(wh.path(f"{table}_published"))
    values = [c for c in rows.columns if c not in ("door_id", "window_start", "batch")]
    last = rows.groupBy("door_id", "window_start").agg(F.max_by(F.struct(*values), "batch").alias("last"))
    return last.select("door_id", "window_start", "last.*")


def streaming_hourly_door_load(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    *,
    continuous: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Readings, openings and peak temperature per door and event-time hour.

    Each micro-batch is counted alone and its counts stored under the batch's id; a window is
    the sum of its batches. No state is kept between batches and no row is too late to count:
    a late row corrects its window. Windows are published once they close; see `published_windows`.
    """
    wh = Warehouse(spark, warehouse or default_warehouse(spark, "stream-hourly"))
    table = "hourly_door_load"
    rows = log_stream(spark, root, ["motor_command", "motor_temperature"], max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("door_id", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("window_start")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(command_is_open()).alias("openings"),
            F.max("motor_temperature").alias("max_motor_temp"),
        )
        write_batch(wh, table, counts, batch_id)
        publish_windows(wh, table, batch_id)

    q = _run(rows.writeStream.foreachBatch(sink), wh.path(f"_checkpoints/{table}"), continuous)
    return q if continuous else hourly_load(spark.read.parquet(wh.path(table)))


def streaming_incident_enrichment(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    *,
    continuous: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Incidents enriched with registry context and alert severity, each id once.

    A micro-batch drops its own repeats and the ids that earlier batches stored, however long
    ago, and is stored under its id, so a replayed batch gives the same rows.
    """
    wh = Warehouse(spark, warehouse or default_warehouse(spark, "stream-incidents"))
    table = "enriched_incidents"
    inc = read_raw_stream(spark, root, "incident_events", max_files)
    inc = inc.where(
        F.col("incident_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("door_id").isNotNull()
    ).select(
        strip_ws("incident_id").alias("incident_id"),
        "timestamp",
        strip_ws("door_id").alias("door_id"),
        strip_ws("alert_type_id").alias("alert_type_id"),
    )
    reg = read_raw(spark, root, "doors_registry").select(
        strip_ws("door_id").alias("door_id"),
        strip_ws("installation_environment").alias("installation_environment"),
        strip_ws("customer_type").alias("customer_type"),
        strip_ws("context_criticality_id").alias("context_criticality_id"),
    )
    alerts = read_raw(spark, root, "alert_types").select(
        strip_ws("alert_type_id").alias("alert_type_id"),
        strip_ws("alert_type").alias("alert_type"),
        strip_ws("technical_severity").alias("technical_severity"),
        F.lower(strip_ws("safety_related")).alias("safety_related"),
    )
    columns = ["incident_id", "timestamp", "door_id", *alerts.columns, *reg.columns[1:]]

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["incident_id"])
        if batch_id and wh.has_folder(table):
            stored = spark.read.parquet(wh.path(table)).where(F.col("batch") < batch_id)
            new = new.join(stored.select("incident_id"), "incident_id", "left_anti")
        enriched = new.join(alerts, "alert_type_id", "left").join(reg, "door_id", "left")
        write_batch(wh, table, enriched.select(*columns), batch_id)

    q = _run(inc.writeStream.foreachBatch(sink), wh.path(f"_checkpoints/{table}"), continuous)
    return q if continuous else spark.read.parquet(wh.path(table)).select(*columns)
