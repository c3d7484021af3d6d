import numpy as np
import pandas as pd
import pytest
from portico.operators.stats import average_rank, exact_quantile


def test_average_rank_ties(spark):
    df = spark.createDataFrame([(i, float(s)) for i, s in enumerate([9, 9, 9, 9, 5, 5, 1])], "id int, score double")
    got = {r.id: r.rank for r in average_rank(df, "score").collect()}
    assert [got[i] for i in range(7)] == [2, 2, 2, 2, 5, 5, 7]


@pytest.mark.parametrize("q", [0.0, 0.1, 0.5, 0.9, 1.0])
def test_exact_quantile_matches_numpy(spark, q):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=5000), np.full(300, 1.25)])
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    got = exact_quantile(df, "v", q, bins=16, collect_limit=50)
    assert got == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)
