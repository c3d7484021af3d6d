import datetime as dt
import shutil
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from portico.plans import behavior
from portico.sources.warehouse import Warehouse
from portico.streaming import jobs
from tests.compare import assert_matches, duck


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_cycles_equal_batch_and_restart(spark, sf001, scratch_dir):
    got = jobs.streaming_daily_door_cycles(spark, sf001, warehouse=scratch_dir)
    assert_matches(got, sf001, behavior.DAILY_DOOR_CYCLES_SQL)
    again = jobs.streaming_daily_door_cycles(spark, sf001, warehouse=scratch_dir)
    assert _rows(again) == _rows(got)


HEALTH_SQL = """
WITH rows AS ({logs})
SELECT door_id, count(*) AS readings, avg(motor_temperature) AS avg_motor_temp,
       max(motor_temperature) AS max_motor_temp,
       CAST(count_if(emergency_stop_activated = 1) AS BIGINT) AS emergency_stops,
       CAST(count_if(sensor_hit) AS BIGINT) AS sensor_rows, max("timestamp") AS last_seen
FROM rows GROUP BY door_id
"""

HOURLY_SQL = """
WITH rows AS ({logs})
SELECT door_id, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(*) AS readings,
       CAST(count_if(coalesce(lower(trim(motor_command)) = 'open', false)) AS BIGINT) AS openings,
       max(motor_temperature) AS max_motor_temp
FROM rows GROUP BY ALL
"""


def _logs_sql(cols):
    from portico.plans.sqlgen import logs_sql
    from portico.schemas import BEHAVIOR_FLAGS

    return logs_sql(cols, flags=BEHAVIOR_FLAGS)


def test_door_health(spark, sf001, scratch_dir):
    got = jobs.streaming_door_health(spark, sf001, warehouse=scratch_dir)
    assert_matches(got, sf001, HEALTH_SQL.format(logs=_logs_sql(["motor_temperature", "emergency_stop_activated"])))


def test_hourly_load(spark, sf001, scratch_dir):
    got = jobs.streaming_hourly_door_load(spark, sf001, warehouse=scratch_dir)
    assert_matches(got, sf001, HOURLY_SQL.format(logs=_logs_sql(["motor_command", "motor_temperature"])))


def test_incident_enrichment_once_per_id(spark, sf001, scratch_dir):
    got = jobs.streaming_incident_enrichment(spark, sf001, warehouse=scratch_dir)
    ids = [r.incident_id for r in got.select("incident_id").collect()]
    _, want = duck(sf001, "SELECT count(DISTINCT incident_id) FROM incident_events WHERE incident_id IS NOT NULL "
                          "AND timestamp IS NOT NULL AND door_id IS NOT NULL")
    assert len(ids) == len(set(ids)) == want[0][0]
    again = jobs.streaming_incident_enrichment(spark, sf001, warehouse=scratch_dir)
    assert again.count() == len(ids)


def test_files_in_any_order_give_the_same_rows(spark, tmp_path, sf0001):
    """One file per batch, the latest readings first, and a restart in between."""
    names = ("pedestrian_operations_log", "industrial_operations_log", "garage_operations_log", "incident_events")
    for name in ("doors_registry", "alert_types"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    late = {}
    for name in names:
        rows = pq.read_table(f"{sf0001}/{name}.parquet").sort_by([("timestamp", "descending")])
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        half = len(rows) // 2
        pq.write_table(rows[:half], folder / "part-0.parquet")
        late[folder / "part-1.parquet"] = rows[half:]
    wh = str(tmp_path / "wh")
    every = (jobs.streaming_hourly_door_load, jobs.streaming_incident_enrichment, jobs.streaming_daily_door_cycles)
    for job in every:
        job(spark, str(tmp_path), warehouse=wh, max_files=1)
    for path, rows in late.items():
        pq.write_table(rows, path)
    for job in every:
        got = job(spark, str(tmp_path), warehouse=wh, max_files=1)
        whole = job(spark, sf0001, warehouse=str(tmp_path / f"whole-{job.__name__}"))
        assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
    # Published are the windows that ended three days before the latest one, late readings included.
    hourly = jobs.hourly_load(spark.read.parquet(f"{wh}/hourly_door_load"))
    limit = hourly.agg(F.max("window_start")).first()[0] - dt.timedelta(days=3)
    published = jobs.published_windows(Warehouse(spark, wh)).select(*hourly.columns)
    assert published.count() > 0
    assert sorted(map(str, published.collect())) == sorted(map(str, hourly.where(F.col("window_end") <= F.lit(limit)).collect()))


def test_a_write_that_broke_off_loses_no_door(spark, sf0001, scratch_dir):
    """The batch's files were half written when the job stopped, and its progress wasn't saved."""
    whole = _rows(jobs.streaming_door_health(spark, sf0001, warehouse=scratch_dir))
    folder = Path(scratch_dir)
    for part in sorted((folder / "door_health" / "batch=0").glob("*.parquet"))[1:]:
        part.unlink()
    for saved in list((folder / "_checkpoints" / "door_health" / "commits").glob("*0*")):
        saved.unlink()
    assert _rows(jobs.streaming_door_health(spark, sf0001, warehouse=scratch_dir)) == whole


def test_stream_resumes_over_arriving_files(spark, tmp_path, sf001):
    # Copy the logs as a folder of parts and let the stream pick them up two at a time.
    src = tmp_path / "src"
    src.mkdir()
    for name in ("pedestrian_operations_log", "industrial_operations_log", "garage_operations_log"):
        part_dir = src / f"{name}.parquet"
        part_dir.mkdir()
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4).write.mode("overwrite").parquet(str(part_dir / "_tmp"))
        for i, f in enumerate(sorted((part_dir / "_tmp").glob("*.parquet"))):
            shutil.move(str(f), str(part_dir / f"part-{i}.parquet"))
        shutil.rmtree(part_dir / "_tmp")
    wh = str(tmp_path / "wh")
    first = jobs.streaming_daily_door_cycles(spark, str(src), warehouse=wh, max_files=2)
    second = jobs.streaming_daily_door_cycles(spark, str(src), warehouse=wh, max_files=2)
    assert _rows(first) == _rows(second)
    assert_matches(second, sf001, behavior.DAILY_DOOR_CYCLES_SQL)
