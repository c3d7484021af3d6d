"""Table versions: a failed replacement leaves the old rows."""

import pytest

from portico.functions.numeric import merged_stddev, moments
from portico.sources.warehouse import KeyViolation, Warehouse
from pyspark.sql import functions as F


def test_failed_replacement_keeps_the_old_version(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    wh.replace(spark.range(3), "t")
    with pytest.raises(KeyViolation):
        wh.replace(spark.createDataFrame([(1,), (1,)], "id long"), "t", key=["id"])
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.replace(spark.range(9), "t")
    assert wh.read("t").count() == 3
    wh.replace(wh.read("t").union(spark.range(5, 6)), "t")
    assert wh.read("t").count() == 4


def test_merged_deviation_is_exact_for_steady_values(spark):
    rows = [("steady", d, 40.1) for d in range(9) for _ in range(7)]
    rows += [("large", d, 1e9 + (d + k) % 3) for d in range(9) for k in range(7)] + [("one", 0, 5.0)]
    df = spark.createDataFrame(rows, "k string, d int, v double")
    parts = df.groupBy("k", "d").agg(moments(F.col("v")).alias("m"))
    merged = parts.groupBy("k").agg(F.collect_list("m").alias("m")).select("k", merged_stddev(F.col("m")).alias("s"))
    got = {r.k: r.s for r in merged.collect()}
    assert got["steady"] == 0.0 and got["one"] is None
    # At 1e9 a double holds a mean to about 1e-7.
    assert got["large"] == pytest.approx((63 * 2 / 3 / 62) ** 0.5, rel=1e-7)
