import pytest

from pathlib import Path

from portico.plans import ingest as job
from tests.compare import assert_matches

CASES = [
    (job.clean_operations_logs_frame, job.CLEAN_OPERATIONS_LOGS_SQL),
    (job.clean_incident_events, job.CLEAN_INCIDENT_EVENTS_SQL),
    (job.clean_doors_registry, job.CLEAN_DOORS_REGISTRY_SQL),
    (job.clean_maintenance_history, job.CLEAN_MAINTENANCE_HISTORY_SQL),
    (job.required_field_report, job.REQUIRED_FIELD_REPORT_SQL),
    (job.primary_key_check, job.PRIMARY_KEY_CHECK_SQL),
    (job.raw_shape_reconciliation, job.RAW_SHAPE_RECONCILIATION_SQL),
    (job.registry_type_pivot, job.REGISTRY_TYPE_PIVOT_SQL),
    (job.door_context_trace, job.DOOR_CONTEXT_TRACE_SQL),
    (job.door_context_by_id, job.DOOR_CONTEXT_BY_ID_SQL),
    (job.incidents_by_alert_type, job.INCIDENTS_BY_ALERT_TYPE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_matches(fn(spark, sf001), sf001, sql)


def test_registry_pivot_order(spark, sf001):
    assert_matches(job.registry_type_pivot(spark, sf001), sf001, job.REGISTRY_TYPE_PIVOT_SQL, ordered=True)


def test_csv_roundtrip_loses_nothing(spark, sf001, scratch_dir):
    got = job.maintenance_csv_roundtrip(spark, sf001, warehouse=scratch_dir)
    assert_matches(got, sf001, job.MAINTENANCE_CSV_ROUNDTRIP_SQL)
    assert dict(got.dtypes)["days_to_next_failure"] == "double"


def test_clean_logs_written_by_day(spark, sf001, scratch_dir):
    got = job.clean_operations_logs(spark, sf001, warehouse=scratch_dir)
    assert_matches(got, sf001, job.CLEAN_OPERATIONS_LOGS_SQL)
    parts = list(Path(scratch_dir, job.TELEMETRY_TABLE).glob("*/day=*"))
    assert len(parts) > 100


def test_ingest_status_and_rerun(spark, sf001, scratch_dir):
    first = job.ingest_raw_tables(spark, sf001, warehouse=scratch_dir)
    assert_matches(first, sf001, job.INGEST_RAW_TABLES_SQL)
    second = {r.table_name: r.status for r in job.ingest_raw_tables(spark, sf001, warehouse=scratch_dir).collect()}
    loaded = {r.table_name for r in first.collect() if r.status == "loaded"}
    assert all(second[t] == "skipped" for t in loaded)
