"""Segmentation jobs: which doors behave alike?

The five rounded behaviour metrics are standardized across doors and cached; k-means,
DBSCAN, HDBSCAN and Gaussian-mixture searches score every trial by mean silhouette, the best
mixture's labels are written back to the stored behaviour table by one keyed update,
and the segments are profiled. Every fit is a distributed job over the cached
features; the trials of one search advance together (see the kmeans and gmm modules).
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from portico.operators import dbscan as db
from portico.operators import gmm, kmeans
from portico.operators import hdbscan as hdb
from portico.operators.behavior import METRIC_COLUMNS
from portico.operators.cluster_metrics import (
    davies_bouldin_calinski,
    mean_silhouette,
    principal_components,
    silhouette_values,
)
from portico.operators.stats import standardize
from portico.operators.update import apply_update
from portico.plans.behavior import BEHAVIOR_TABLE, behavior_metrics_frame
from portico.plans.context import default_warehouse
from portico.sources.scratch import free_disk
from portico.sources.warehouse import Warehouse

Z = [f"z_{m}" for m in METRIC_COLUMNS]
DBSCAN_EPS, DBSCAN_MIN_SAMPLES = 0.8, 10
TRIALS = {"kmeans": 50, "dbscan": 80, "hdbscan": 60, "gmm": 60}
KMEANS_RESTARTS = 10
SEED = 42
COVARIANCES = ["full", "tied", "diag", "spherical"]


def standardized_from_metrics(metrics: DataFrame) -> DataFrame:
    return standardize(metrics, METRIC_COLUMNS)


def computed_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The behaviour metrics, computed once and checkpointed.

    They are a row for each door but come from all log rows, and every job here reads them more
    than once. What summing up the logs left on disk can go when they are stored.
    """
    metrics = behavior_metrics_frame(spark, root).checkpoint()
    free_disk(spark)
    return metrics


def standardized_behavior_features(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of the five behaviour metrics, the clustering input."""
    return standardized_from_metrics(computed_metrics(spark, root))


def behavior_pca(spark: SparkSession, root: str) -> DataFrame:
    """Two principal components of the standardized metrics and their variance shares."""
    z = standardized_behavior_features(spark, root).persist()
    scores, ratios = principal_components(z, Z)
    return scores.select(
        "door_id",
        "pc1",
        "pc2",
        F.lit(float(ratios[0])).alias("explained_1"),
        F.lit(float(ratios[1])).alias("explained_2"),
    )


def renumber_by_smallest_key(labels: DataFrame, group: str = "labeling", key: str = "door_id") -> DataFrame:
    """Relabel clusters 0.. in order of their smallest member key (noise -1 kept)."""
    real = labels.where(F.col("label") >= 0)
    first = real.groupBy(group, "label").agg(F.min(key).alias("_first"))
    order = first.select(
        group, "label", (F.row_number().over(Window.partitionBy(group).orderBy("_first")) - 1).alias("_new")
    )
    out = labels.join(order, [group, "label"], "left").withColumn(
        "label", F.coalesce(F.col("_new"), F.lit(-1)).cast("int")
    )
    return out.drop("_new")


# ------------------------------------------------------------------------------ DBSCAN


def dbscan_from_features(z: DataFrame, eps: float = DBSCAN_EPS, min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    return db.dbscan(z, Z, eps, min_samples)


def dbscan_segments(spark: SparkSession, root: str) -> DataFrame:
    """Density clusters with eps 0.8 and 10 minimum samples; noise is -1."""
    z = standardized_behavior_features(spark, root).persist()
    return dbscan_from_features(z)


def dbscan_noise_summary(spark: SparkSession, root: str) -> DataFrame:
    """Doors, noise doors, noise share and real clusters of the density clustering."""
    seg = dbscan_segments(spark, root)
    return seg.agg(
        F.count(F.lit(1)).alias("doors"),
        F.count_if(F.col("cluster") == -1).alias("noise_doors"),
        (F.lit(100.0) * F.count_if(F.col("cluster") == -1) / F.count(F.lit(1))).alias("noise_pct"),
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("clusters"),
    )


def dbscan_centroid_distance(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance between density clusters 0 and 1 in the rounded metric units."""
    metrics = computed_metrics(spark, root)
    seg = dbscan_from_features(standardized_from_metrics(metrics))
    j = seg.where(F.col("cluster").isin(0, 1)).join(metrics, "door_id")
    means = [F.avg(F.col(m).cast("double")).alias(m) for m in METRIC_COLUMNS]
    c = {r["cluster"]: r for r in j.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *means).collect()}
    n0 = c[0]["n"] if 0 in c else 0
    n1 = c[1]["n"] if 1 in c else 0
    dist = None
    if 0 in c and 1 in c:
        dist = math.sqrt(sum((c[0][m] - c[1][m]) ** 2 for m in METRIC_COLUMNS if c[0][m] is not None and c[1][m] is not None))
    schema = StructType(
        [StructField("doors_0", LongType()), StructField("doors_1", LongType()), StructField("distance", DoubleType())]
    )
    return spark.createDataFrame([(n0, n1, dist)], schema)


# -------------------------------------------------------------------------- silhouette


def door_silhouette_values(spark: SparkSession, root: str) -> DataFrame:
    """Each door's silhouette when doors are grouped by door type."""
    metrics = computed_metrics(spark, root)
    z = standardized_from_metrics(metrics)
    typed = metrics.where(F.col("door_type").isNotNull()).select("door_id", "door_type")
    codes = typed.select("door_type").distinct().select(
        "door_type", (F.dense_rank().over(Window.orderBy("door_type")) - 1).alias("label")
    )
    labels = typed.join(codes, "door_type").select(F.lit("door_type").alias("labeling"), "door_id", "label")
    vals = silhouette_values(z, labels, Z)
    return vals.join(codes, "label").select(
        "door_id", F.col("door_type").alias("label"), "silhouette"
    )


def _text_labels(metrics: DataFrame, column: str) -> DataFrame:
    have = metrics.where(F.col(column).isNotNull()).select("door_id", column)
    codes = have.select(column).distinct().select(
        column, (F.dense_rank().over(Window.orderBy(column)) - 1).alias("label")
    )
    return have.join(codes, column).select(F.lit(column).alias("labeling"), "door_id", "label")


#: Holds how the best model of each search compares.
MODELS_TABLE = "cluster_models"

COMPARISON_SCHEMA = StructType(
    [
        StructField("labelling", StringType()),
        StructField("points", LongType()),
        StructField("clusters", LongType()),
        StructField("silhouette", DoubleType()),
        StructField("davies_bouldin", DoubleType()),
        StructField("calinski_harabasz", DoubleType()),
        StructField("is_best", BooleanType()),
    ]
)


def compare_labelings(spark: SparkSession, z: DataFrame, labels: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cluster count, silhouette, Davies-Bouldin and Calinski-Harabasz of the named labellings.

    The indices are null under two clusters or four points, also where nothing is labelled. Of
    labellings with the same silhouette the first named is the best.
    """
    labels = labels.persist()
    shapes = labels.groupBy("labeling").agg(F.count("*").alias("points"), F.count_distinct("label").alias("clusters"))
    counts = {r["labeling"]: (r["points"], r["clusters"]) for r in shapes.collect()}
    sil = {r["labeling"]: r["silhouette"] for r in mean_silhouette(silhouette_values(z, labels, Z)).collect()}
    other = davies_bouldin_calinski(z, labels, Z)
    labels.unpersist()
    indices = {}
    for name in names:
        points, clusters = counts.get(name, (0, 0))
        known = clusters >= 2 and points >= 4
        indices[name] = (points, clusters, *((sil[name], *other[name]) if known else (None, None, None)))
    scored = [name for name in names if indices[name][2] is not None]
    # Sums in another order differ in the last digits, which must not decide between equals.
    best = max(scored, key=lambda name: round(indices[name][2], 12), default=None)
    return spark.createDataFrame([(name, *indices[name], name == best) for name in names], COMPARISON_SCHEMA)


def cluster_index_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Door type, environment and DBSCAN labellings compared by quality indices."""
    metrics = computed_metrics(spark, root)
    z = standardized_from_metrics(metrics).persist()
    seg = dbscan_from_features(z).where(F.col("cluster") >= 0)
    labels = (
        _text_labels(metrics, "door_type")
        .unionByName(_text_labels(metrics, "environment"))
        .unionByName(seg.select(F.lit("dbscan").alias("labeling"), "door_id", F.col("cluster").alias("label")))
    )
    return compare_labelings(spark, z, labels, ["dbscan", "door_type", "environment"])


# ------------------------------------------------------------------------------ searches


def _log_uniform(rng, lo, hi):
    return float(math.exp(rng.uniform(math.log(lo), math.log(hi))))


def sample_trials(algorithm: str, n: int, seed: int = SEED) -> list[dict]:
    """Seeded settings for each trial of a search."""
    offset = {"kmeans": 0, "dbscan": 1, "hdbscan": 2, "gmm": 3}[algorithm]
    rng = np.random.default_rng([seed, offset])
    out = []
    for _ in range(n):
        if algorithm == "kmeans":
            out.append(
                {
                    "n_clusters": int(rng.integers(2, 16)),
                    "init": ["k-means++", "random"][int(rng.integers(0, 2))],
                    "max_iter": int(rng.integers(100, 501)),
                    "tol": _log_uniform(rng, 1e-5, 1e-2),
                }
            )
        elif algorithm == "gmm":
            out.append(
                {
                    "n_components": int(rng.integers(2, 16)),
                    "covariance_type": COVARIANCES[int(rng.integers(0, 4))],
                    "max_iter": int(rng.integers(100, 501)),
                    "tol": _log_uniform(rng, 1e-5, 1e-2),
                }
            )
        elif algorithm == "dbscan":
            out.append({"eps": float(rng.uniform(0.05, 3.0)), "min_samples": int(rng.integers(2, 21))})
        elif algorithm == "hdbscan":
            sizes = {"min_cluster_size": int(rng.integers(5, 51)), "min_samples": int(rng.integers(1, 21))}
            out.append(sizes | {"cluster_selection_epsilon": float(rng.uniform(0, 1))})
        else:
            raise ValueError(algorithm)
    return out


def _score_labelings(z: DataFrame, labels: DataFrame, names: list[str]) -> dict[str, float]:
    """Mean silhouette per labelling, -1 when invalid (under 2 clusters or 2 points per cluster)."""
    labels = labels.where(F.col("label") >= 0).persist()
    shape = {
        r["labeling"]: (r["n"], r["k"])
        for r in labels.groupBy("labeling").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("k")).collect()
    }
    valid = [nm for nm in names if nm in shape and shape[nm][1] >= 2 and shape[nm][0] / shape[nm][1] >= 2]
    out = {nm: -1.0 for nm in names}
    if valid:
        sel = labels.where(F.col("labeling").isin(valid))
        for r in mean_silhouette(silhouette_values(z, sel, Z)).collect():
            out[r["labeling"]] = float(r["silhouette"])
    return out


class SearchResult:
    def __init__(self, algorithm: str, params: list[dict], scores: list[float], labels: DataFrame):
        self.algorithm, self.params, self.scores, self.labels = algorithm, params, scores, labels
        self.best = int(np.argmax(scores)) if scores else -1

    def trials(self) -> list[tuple]:
        return [
            (self.algorithm, i, json.dumps(p, sort_keys=True), float(s), i == self.best)
            for i, (p, s) in enumerate(zip(self.params, self.scores))
        ]

    def best_labels(self) -> DataFrame:
        """(door_id, label, ...) of the best trial, numbered by smallest door id."""
        return self.labels.where(F.col("labeling") == f"{self.algorithm}:{self.best}")


def kmeans_search(z: DataFrame, n_trials: int = TRIALS["kmeans"], restarts: int = KMEANS_RESTARTS, seed: int = SEED) -> SearchResult:
    params = sample_trials("kmeans", n_trials, seed)
    runs = [
        kmeans.Run(t * restarts + s, p["n_clusters"], p["init"], p["max_iter"], p["tol"], seed * 1000 + t * restarts + s)
        for t, p in enumerate(params)
        for s in range(restarts)
    ]
    centres, inertia = kmeans.lloyd(z, Z, runs)
    best_runs = {}
    for t in range(n_trials):
        cands = [t * restarts + s for s in range(restarts)]
        best_runs[t] = min(cands, key=lambda r: (inertia[r], r))
    lab = kmeans.assign(z, Z, {best_runs[t]: centres[best_runs[t]] for t in range(n_trials)})
    to_trial = {r: t for t, r in best_runs.items()}
    mapping = F.create_map(*[x for r, t in to_trial.items() for x in (F.lit(r), F.lit(f"kmeans:{t}"))])
    labels = renumber_by_smallest_key(lab.select(mapping[F.col("run")].alias("labeling"), "door_id", "label")).persist()
    names = [f"kmeans:{t}" for t in range(n_trials)]
    scores = _score_labelings(z, labels, names)
    return SearchResult("kmeans", params, [scores[nm] for nm in names], labels)


def gmm_search(z: DataFrame, n_trials: int = TRIALS["gmm"], seed: int = SEED) -> SearchResult:
    params = sample_trials("gmm", n_trials, seed)
    fits = [
        gmm.Fit(t, p["n_components"], p["covariance_type"], p["max_iter"], p["tol"], seed * 1000 + t)
        for t, p in enumerate(params)
    ]
    state = gmm.fit_mixtures(z, Z, fits)
    ok = {r: s for r, s in state.items() if s is not None}
    names = [f"gmm:{t}" for t in range(n_trials)]
    if not ok:
        empty = z.sparkSession.createDataFrame([], "labeling string, door_id string, label int, probability double")
        return SearchResult("gmm", params, [-1.0] * n_trials, empty)
    lab = gmm.assign_mixture(z, Z, ok)
    mapping = F.create_map(*[x for r in ok for x in (F.lit(r), F.lit(f"gmm:{r}"))])
    labels = renumber_by_smallest_key(
        lab.select(mapping[F.col("run")].alias("labeling"), "door_id", "label", "probability")
    ).persist()
    scores = _score_labelings(z, labels, names)
    return SearchResult("gmm", params, [scores[nm] for nm in names], labels)


def dbscan_search(z: DataFrame, n_trials: int = TRIALS["dbscan"], seed: int = SEED) -> SearchResult:
    params = sample_trials("dbscan", n_trials, seed)
    seg = db.dbscan_groups(z, Z, [(t, p["eps"], p["min_samples"]) for t, p in enumerate(params)])
    labels = seg.select(
        F.concat(F.lit("dbscan:"), F.col("grp").cast("string")).alias("labeling"),
        "door_id",
        F.col("cluster").alias("label"),
    ).persist()
    names = [f"dbscan:{t}" for t in range(n_trials)]
    scores = _score_labelings(z, labels, names)
    return SearchResult("dbscan", params, [scores[nm] for nm in names], labels)


def hdbscan_search(z: DataFrame, n_trials: int = TRIALS["hdbscan"], seed: int = SEED) -> SearchResult:
    params = sample_trials("hdbscan", n_trials, seed)
    settings = [hdb.Setting(t, p["min_cluster_size"], p["min_samples"], p["cluster_selection_epsilon"]) for t, p in enumerate(params)]
    found = hdb.hdbscan_groups(z, Z, settings)
    names = [f"hdbscan:{t}" for t in range(n_trials)]
    labeled = found.select(F.concat(F.lit("hdbscan:"), "grp").alias("labeling"), "door_id", F.col("cluster").alias("label"))
    labels = renumber_by_smallest_key(labeled).persist()
    scores = _score_labelings(z, labels, names)
    return SearchResult("hdbscan", params, [scores[nm] for nm in names], labels)


def kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Best k-means labelling by silhouette search."""
    z = standardized_behavior_features(spark, root).persist()
    res = kmeans_search(z)
    return res.best_labels().select("door_id", F.col("label").alias("cluster"))


def hdbscan_segments(spark: SparkSession, root: str) -> DataFrame:
    """Best hierarchical density labelling by silhouette search; noise is -1."""
    z = standardized_behavior_features(spark, root).persist()
    return hdbscan_search(z).best_labels().select("door_id", F.col("label").alias("cluster"))


def gmm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Best Gaussian-mixture labelling by silhouette search, with its posterior."""
    z = standardized_behavior_features(spark, root).persist()
    res = gmm_search(z)
    return res.best_labels().select("door_id", F.col("label").alias("cluster"), "probability")


TRIALS_SCHEMA = StructType(
    [
        StructField("algorithm", StringType()),
        StructField("trial", IntegerType()),
        StructField("params", StringType()),
        StructField("score", DoubleType()),
        StructField("is_best", BooleanType()),
    ]
)


def run_searches(z: DataFrame) -> dict[str, SearchResult]:
    return {"kmeans": kmeans_search(z), "dbscan": dbscan_search(z), "hdbscan": hdbscan_search(z), "gmm": gmm_search(z)}


def cluster_search_trials(spark: SparkSession, root: str) -> DataFrame:
    """Every trial of the clustering searches with its settings and silhouette."""
    z = standardized_behavior_features(spark, root).persist()
    rows = [t for res in run_searches(z).values() for t in res.trials()]
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


def compare_models(z: DataFrame, results: dict[str, SearchResult]) -> DataFrame:
    """The best model of each search: doors, noise, clusters and quality indices."""
    models = [res.best_labels().select(F.lit(name).alias("labeling"), "door_id", "label") for name, res in results.items()]
    compared = compare_labelings(z.sparkSession, z, reduce(DataFrame.unionByName, models).where("label >= 0"), list(results))
    doors = F.lit(z.count())
    return compared.select(
        F.col("labelling").alias("algorithm"),
        doors.cast("long").alias("doors"),
        (doors - F.col("points")).cast("long").alias("noise_doors"),
        *("clusters", "silhouette", "davies_bouldin", "calinski_harabasz", "is_best"),
    )


def best_cluster_models(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Search each clustering family and store how their best models compare."""
    wh = Warehouse(spark, warehouse or default_warehouse(spark, "models"))
    z = standardized_behavior_features(spark, root).persist()
    stored = wh.replace(compare_models(z, run_searches(z)), MODELS_TABLE)
    z.unpersist()
    return stored


def segment_doors(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Search, compare the best models, and store the best mixture labels as cluster_gmm."""
    wh = Warehouse(spark, warehouse or default_warehouse(spark, "segments"))
    if not wh.exists(BEHAVIOR_TABLE):
        wh.replace(behavior_metrics_frame(spark, root), BEHAVIOR_TABLE, key=["door_id"])
    stored = wh.read(BEHAVIOR_TABLE)
    metrics = stored.drop("cluster_gmm") if "cluster_gmm" in stored.columns else stored
    z = standardized_from_metrics(metrics).persist()
    results = run_searches(z)
    wh.replace(compare_models(z, results), MODELS_TABLE)
    labels = results["gmm"].best_labels().select("door_id", F.col("label").cast("int").alias("cluster_gmm"))
    return apply_update(wh, BEHAVIOR_TABLE, labels, ["door_id"], ["cluster_gmm"])


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Members, mean metrics and most common environment and type per segment."""
    seg = segment_doors(spark, root)
    means = [F.bround(F.avg(F.col(m).cast("double")), 3).alias(m) for m in METRIC_COLUMNS]
    base = seg.groupBy("cluster_gmm").agg(F.count(F.lit(1)).alias("doors"), *means)
    modes = []
    for c in ("environment", "door_type"):
        counts = seg.where(F.col(c).isNotNull()).groupBy("cluster_gmm", c).agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("cluster_gmm").orderBy(F.desc("n"), F.asc(c))
        modes.append(counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("cluster_gmm", c))
    out = base
    for m in modes:
        out = out.join(m, "cluster_gmm", "left")
    return out.select("cluster_gmm", "doors", *METRIC_COLUMNS, "environment", "door_type")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _metrics_sql() -> str:
    from portico.plans.behavior import DOOR_BEHAVIOR_METRICS_SQL

    return DOOR_BEHAVIOR_METRICS_SQL.strip()


_ZP = ", ".join(f"avg(CAST({m} AS DOUBLE)) AS m_{m}, stddev_pop(CAST({m} AS DOUBLE)) AS s_{m}" for m in METRIC_COLUMNS)
_ZC = ",\n  ".join(
    f"CASE WHEN {m} IS NULL OR s_{m} IS NULL OR s_{m} = 0 THEN 0.0 ELSE (CAST({m} AS DOUBLE) - m_{m}) / s_{m} END AS z_{m}"
    for m in METRIC_COLUMNS
)
_Z_CTE = f"""bm AS ({_metrics_sql()}),
p AS (SELECT {_ZP} FROM bm),
z AS (SELECT door_id, door_type, {_ZC} FROM bm, p)"""

STANDARDIZED_BEHAVIOR_FEATURES_SQL = f"""
WITH {_Z_CTE}
SELECT door_id, {", ".join(Z)} FROM z
"""

_DIST = "sqrt(" + " + ".join(f"pow(a.{c} - b.{c}, 2)" for c in Z) + ")"

DOOR_SILHOUETTE_VALUES_SQL = f"""
WITH {_Z_CTE},
t AS (SELECT * FROM z WHERE door_type IS NOT NULL),
pd AS (
  SELECT a.door_id, a.door_type AS own, b.door_type AS other, sum({_DIST}) AS dsum, count(*) AS n
  FROM t a JOIN t b ON a.door_id <> b.door_id GROUP BY 1, 2, 3
),
ab AS (
  SELECT t.door_id, t.door_type,
    (SELECT dsum / n FROM pd WHERE pd.door_id = t.door_id AND other = t.door_type) AS a,
    (SELECT min(dsum / n) FROM pd WHERE pd.door_id = t.door_id AND other <> t.door_type) AS b
  FROM t
)
SELECT door_id, door_type AS label,
  CASE WHEN (SELECT count(DISTINCT door_type) FROM t) < 2 THEN NULL
       WHEN a IS NULL THEN 0.0
       WHEN greatest(a, b) = 0 THEN 0.0
       ELSE (b - a) / greatest(a, b) END AS silhouette
FROM ab
"""
