"""Readings around incidents and maintenance against reference SQL and small invented tables."""

import datetime as dt

import pytest

from portico.plans import incident_context as job
from tests.compare import assert_matches
from tests.conftest import data_root

CASES = [
    (job.alert_precursors, job.ALERT_PRECURSORS_SQL),
    (job.incident_sensor_state, job.INCIDENT_SENSOR_STATE_SQL),
    (job.maintenance_effect, job.MAINTENANCE_EFFECT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, fn, sql, folder):
    root = data_root() / folder
    if not root.exists():
        pytest.skip("no such tables")
    assert_matches(fn(spark, str(root)), str(root), sql)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 10, day, hour)


def test_both_ends_of_the_hours_before_count(spark):
    times = [(1, 0), (1, 1), (1, 1), (2, 5), (3, 1), (3, 2), (9, 0)]
    readings = spark.createDataFrame(
        [("a", at(*t), 10.0 * k if k else None, int(k == 1)) for k, t in enumerate(times)] + [("b", at(1), 5.0, 1)],
        "door_id string, timestamp timestamp_ntz, motor_temperature double, emergency_stop_activated int",
    )
    events = [("1", "a ", "A", at(3, 1)), ("1", "a ", "A", at(3, 1)), ("2", "a", "A", at(3, 1)), ("3", "c", "A", at(3)), ("4", "c", "B", at(3))]
    incidents = spark.createDataFrame(events, "incident_id string, door_id string, alert_type_id string, timestamp timestamp_ntz")
    rows = {r.alert_type_id: tuple(r)[1:] for r in job.precursors(readings, incidents).collect()}
    # Both incidents of door a see the readings with temperatures 10, 20, 30 and 40; its mean is 35.
    assert rows["A"] == (3, 1, 8, pytest.approx(-10), pytest.approx(0.25), pytest.approx(1 / 7))
    assert rows["B"] == (1, 1, 0, None, None, None)
    assert job.precursors(readings, incidents.limit(0)).isEmpty()
    assert {r.readings for r in job.precursors(readings.limit(0), incidents).collect()} == {0}
