import numpy as np
import pandas as pd
import pytest
from portico.plans import segmentation as job
from portico.plans.behavior import behavior_metrics_frame
from tests.compare import assert_matches

CASES = [
    (job.standardized_behavior_features, job.STANDARDIZED_BEHAVIOR_FEATURES_SQL),
    (job.door_silhouette_values, job.DOOR_SILHOUETTE_VALUES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_matches(fn(spark, sf001), sf001, sql)


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


def six_groups(n_per=40, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 6, size=(6, 5))
    x = np.vstack([c + rng.normal(0, 0.4, size=(n_per, 5)) for c in centres])
    truth = np.repeat(np.arange(6), n_per)
    ids = [f"D{i:04d}" for i in range(len(x))]
    return ids, x, truth


def frame(spark, ids, x):
    pdf = pd.DataFrame(x, columns=job.Z)
    pdf.insert(0, "door_id", ids)
    return spark.createDataFrame(pdf)


def same_partition(a, b):
    pairs_a = {(i, j) for i in range(len(a)) for j in range(len(a)) if a[i] == a[j]}
    pairs_b = {(i, j) for i in range(len(b)) for j in range(len(b)) if b[i] == b[j]}
    return pairs_a == pairs_b


def brute_dbscan(ids, x, eps, min_samples):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= min_samples
    comp = {}
    for i in sorted(np.flatnonzero(core), key=lambda i: ids[i]):
        if i in comp:
            continue
        stack, members = [i], []
        comp[i] = i
        while stack:
            u = stack.pop()
            members.append(u)
            for v in np.flatnonzero(nb[u] & core):
                if v not in comp:
                    comp[v] = i
                    stack.append(v)
    roots = sorted({comp[i] for i in comp}, key=lambda i: min(ids[j] for j in comp if comp[j] == i))
    num = {r: k for k, r in enumerate(roots)}
    lab = {}
    for i in range(len(x)):
        if core[i]:
            lab[ids[i]] = num[comp[i]]
        else:
            cs = [num[comp[j]] for j in np.flatnonzero(nb[i] & core)]
            lab[ids[i]] = min(cs) if cs else -1
    return lab, {ids[i]: bool(core[i]) for i in range(len(x))}


def test_search_picks_six_groups(spark):
    ids, x, truth = six_groups()
    pts = frame(spark, ids, x)
    res = job.kmeans_search(pts, n_trials=12, restarts=3)
    best = {r.door_id: r.label for r in res.best_labels().collect()}
    assert res.params[res.best]["n_clusters"] == 6
    assert same_partition([best[i] for i in ids], list(truth))
    assert sorted(set(best.values())) == list(range(6))
    assert best[min(ids)] == 0


def test_models_are_compared_with_noise_and_one_winner(spark):
    x = np.zeros((8, 5))
    x[4:, 0] = 10 + np.arange(4)
    ids = [f"d{i}" for i in range(8)]
    z = frame(spark, ids, x)

    def search(name, labels):
        rows = [(f"{name}:0", i, c) for i, c in zip(ids, labels)]
        return job.SearchResult(name, [{}], [0.5], spark.createDataFrame(rows, "labeling string, door_id string, label int"))

    results = {
        "kmeans": search("kmeans", [0, 0, 0, 0, 1, 1, 1, 1]),
        "dbscan": search("dbscan", [-1] * 8),
        "gmm": search("gmm", [1, 1, 1, 1, 0, 0, 0, 0]),
    }
    rows = {r.algorithm: r for r in job.compare_models(z, results).collect()}
    assert tuple(rows["dbscan"]) == ("dbscan", 8, 8, 0, None, None, None, False)
    assert rows["kmeans"][1:4] == (8, 0, 2) and rows["kmeans"].silhouette > 0.8
    assert [rows[a].is_best for a in results] == [True, False, False]


def test_door_type_environment_and_density_are_compared(spark, sf0001):
    got = job.cluster_index_comparison(spark, sf0001)
    assert got.columns[0] == "labelling"
    rows = {r.labelling: r for r in got.collect()}
    assert set(rows) == {"door_type", "environment", "dbscan"}
    segments = job.dbscan_segments(spark, sf0001)
    noise = job.dbscan_noise_summary(spark, sf0001).first()
    assert rows["dbscan"].points == segments.where("cluster >= 0").count() == noise.doors - noise.noise_doors
    assert rows["dbscan"].clusters == noise.clusters


def test_hierarchical_search_finds_six_groups_and_marks_one_best(spark):
    ids, x, truth = six_groups()
    res = job.hdbscan_search(frame(spark, ids, x), n_trials=8)
    best = {r.door_id: r.label for r in res.best_labels().collect()}
    kept = [i for i in ids if best[i] >= 0]
    assert len(kept) > 0.9 * len(ids)
    assert same_partition([best[i] for i in kept], [t for i, t in zip(ids, truth) if best[i] >= 0])
    assert [row[4] for row in res.trials()].count(True) == 1


def test_metrics_are_computed_once(spark, sf0001, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    def metrics(session, root):
        rows = behavior_metrics_frame(session, root)
        return rows.mapInPandas(counted, rows.schema)

    monkeypatch.setattr(job, "behavior_metrics_frame", metrics)
    assert len(job.standardized_behavior_features(spark, sf0001).collect()) == read.value
