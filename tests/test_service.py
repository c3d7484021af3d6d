"""Outages, survival and dossiers against reference SQL and small hand-made tables."""

import datetime as dt

import pytest

from portico.plans import service as job
from tests.compare import assert_matches

CASES = [
    (job.telemetry_outages, job.TELEMETRY_OUTAGES_SQL),
    (job.incident_survival_curve, job.INCIDENT_SURVIVAL_CURVE_SQL),
    (job.door_service_dossier, job.DOOR_SERVICE_DOSSIER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_matches(fn(spark, sf001), sf001, sql)


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 10, day, hour)


def test_outages_start_beyond_48_hours_and_hold_incidents_strictly_inside(spark):
    # Exactly 48 hours apart, then 49, then silent until the other door's last reading.
    times = [("a", _at(1)), ("a", _at(3)), ("a", _at(3)), ("a", _at(5, 1)), ("b", _at(9)), ("a", dt.datetime(2000, 1, 2))]
    readings = spark.createDataFrame(times, "door_id string, timestamp timestamp_ntz")
    events = [("a ", _at(3), "at start"), ("a", _at(4), "inside"), ("a", _at(4), "inside"), ("a", _at(30), "late")]
    incidents = spark.createDataFrame(events, "door_id string, timestamp timestamp_ntz, incident_id string")
    got = sorted(map(tuple, job.find_outages(readings, incidents).collect()), key=lambda r: r[1])
    assert got == [("a", _at(3), _at(5, 1), 49.0, 1), ("a", _at(5, 1), None, 95.0, 1)]
    assert job.find_outages(readings.limit(0), incidents).count() == 0


def test_survival_counts_open_waits_and_falls_to_zero(spark):
    rows = [("P-1", _at(1), _at(3)), ("P-1", _at(3), None), ("P-2", _at(1), _at(2)), ("P-2", _at(2), _at(9))]
    gaps = spark.createDataFrame(rows, "door_id string, timestamp timestamp_ntz, next_timestamp timestamp_ntz")
    got = sorted((r.day, r.at_risk, r.events, round(r.survival, 9)) for r in job.survival_curve(gaps).collect())
    # The latest incident began on the 3rd, so the open wait has lasted 0 days.
    assert got == [(1, 3, 1, round(2 / 3, 9)), (2, 2, 1, round(1 / 3, 9)), (7, 1, 1, 0.0)]


def test_a_risk_factor_without_type_or_scenario_fits_every_door(spark):
    doors = spark.createDataFrame([("A", "low"), ("A", None), ("B", "low")], "door_type string, usage_scenario string")
    rows = [("1", None, None), ("2", "A", None), ("3", None, "low"), ("4", "A ", "low"), ("5", "C", None)]
    factors = spark.createDataFrame(rows, "risk_factor_id string, door_type string, usage_scenario string")
    got = {(r[0], r[1]): r[2] for r in job.fitting_risk_factors(doors, factors).collect()}
    assert got == {("A", "low"): ["1", "2", "3", "4"], ("A", None): ["1", "2"], ("B", "low"): ["1", "3"]}
