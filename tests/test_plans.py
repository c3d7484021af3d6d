"""Plan shape: filters and column selections reach the Parquet scans."""

from portico.plans import behavior


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_daily_cycles_reads_only_needed_columns(spark, sf001):
    text = plan_text(behavior.daily_door_cycles(spark, sf001))
    assert "IsNotNull(timestamp)" in text and "IsNotNull(door_id)" in text
    for unused in ("encoder_position", "encoder_speed", "motor_torque", "cycle_counter"):
        assert unused not in text
    assert "partial_count" in text
