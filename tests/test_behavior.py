import pytest

from portico.plans import behavior as job
from tests.compare import assert_matches

CASES = [
    (job.daily_door_cycles, job.DAILY_DOOR_CYCLES_SQL),
    (job.door_cycle_rollup, job.DOOR_CYCLE_ROLLUP_SQL),
    (job.door_sensor_stats, job.DOOR_SENSOR_STATS_SQL),
    (job.behavior_metrics_frame, job.DOOR_BEHAVIOR_METRICS_SQL),
    (job.behavior_metrics_quality, job.BEHAVIOR_METRICS_QUALITY_SQL),
    (job.logged_door_activity, job.LOGGED_DOOR_ACTIVITY_SQL),
    (job.unregistered_logged_doors, job.UNREGISTERED_LOGGED_DOORS_SQL),
    (job.behavior_category_counts, job.BEHAVIOR_CATEGORY_COUNTS_SQL),
    (job.behavior_numeric_summary, job.BEHAVIOR_NUMERIC_SUMMARY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_matches(fn(spark, sf001), sf001, sql)
