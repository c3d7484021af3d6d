import numpy as np

from portico.plans import fleet_stats as job
from portico.plans.sqlgen import logs_sql
from tests.compare import duck


def test_active_doors_within_five_percent(spark, sf001):
    got = {r.day: (r.readings, r.active_doors) for r in job.approx_daily_active_doors(spark, sf001).collect()}
    _, exact = duck(sf001, f"WITH r AS ({logs_sql([])}) SELECT CAST(timestamp AS DATE), count(*), count(DISTINCT door_id) FROM r GROUP BY 1")
    assert len(got) == len(exact)
    for day, n, d in exact:
        assert got[day][0] == n
        assert abs(got[day][1] - d) <= 0.05 * d


def test_quantile_ranks(spark, sf001):
    got = {r.log_family: r for r in job.approx_temperature_quantiles(spark, sf001).collect()}
    _, vals = duck(sf001, f"WITH r AS ({logs_sql(['motor_temperature'])}) SELECT log_family, motor_temperature FROM r WHERE motor_temperature IS NOT NULL")
    for fam in ("pedestrian", "industrial", "garage"):
        v = np.sort([x for f, x in vals if f == fam])
        n = len(v)
        assert got[fam].readings == n
        for q, est in ((0.1, got[fam].p10), (0.5, got[fam].p50), (0.9, got[fam].p90)):
            assert est in set(v)
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_installed_base_coverage(spark, sf001):
    from tests.compare import assert_matches

    assert_matches(job.installed_base_coverage(spark, sf001), sf001, job.INSTALLED_BASE_COVERAGE_SQL)
