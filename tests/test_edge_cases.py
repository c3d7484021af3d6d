"""Edge cases on small tables built here; every row below is made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portico.functions.bands import probability_band
from portico.functions.text import clean_text
from portico.plans import behavior
from portico.schemas import SCHEMAS

D1 = dt.datetime(2024, 10, 1, 8, 0)
D2 = dt.datetime(2024, 10, 2, 8, 0)


def make_root(spark, path, tables):
    """Write every raw table (empty unless given) under `path`."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        full = []
        for r in rows:
            full.append(tuple(r.get(f.name) for f in schema.fields))
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return path


def test_clean_text_rules(spark):
    df = spark.createDataFrame([("\tab\t",), ("  NaN ",), ("   ",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["ab", None, "", None]


def test_probability_bands(spark):
    df = spark.createDataFrame([(0.3,), (0.7,), (0.2999,)], "p double")
    assert [r[0] for r in df.select(probability_band(F.col("p"))).collect()] == ["Medium Risk", "High Risk", "Low Risk"]


def test_duplicate_metrics_leave_old_table(spark, scratch_dir, tmp_path):
    from portico.sources.warehouse import KeyViolation, Warehouse

    ok = [{"timestamp": D1, "door_id": "P-1", "motor_command": "open"}]
    root_ok = make_root(spark, str(tmp_path / "ok"), {"pedestrian_operations_log": ok})
    first = behavior.door_behavior_metrics(spark, root_ok, warehouse=scratch_dir).collect()
    both = {"pedestrian_operations_log": ok, "industrial_operations_log": ok}
    root_bad = make_root(spark, str(tmp_path / "bad"), both)
    with pytest.raises(KeyViolation):
        behavior.door_behavior_metrics(spark, root_bad, warehouse=scratch_dir)
    kept = Warehouse(spark, scratch_dir).read(behavior.BEHAVIOR_TABLE).collect()
    assert kept == first
