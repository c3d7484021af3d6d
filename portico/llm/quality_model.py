"""Text quality by gradient-boosted trees over document statistics.

Trees are grown on histograms: every statistic is cut into bins once, and a level of a tree
needs only the sums of gradients per node and bin. All trees have one depth and are stored as
flat arrays, so a batch of documents walks down all trees at once with array indexing.

The model is fitted on a bounded number of labelled documents (`MAX_TRAINING_ROWS`, those
with the smallest id hashes), which are all that the driver sees; every document is scored on
its whole text. Null texts count as empty and are scored like any other. Without labels of
both kinds every score is the share of good labels, or a half if there are none. Rows without
an id are scored but teach nothing; of rows that share an id one teaches. Repeated rows get
the same score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.common import documents, held_out, utf8

MAX_TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, LEARNING_RATE, RIDGE = 80, 4, 64, 0.15, 2.0
FOLDS = 5
#: Scores from here on count as good.
GOOD = 0.3

_BYTES = np.arange(256)
#: Groups of bytes whose share of a text is a statistic.
_GROUPS = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),
        _BYTES == 10,
        _BYTES >= 128,
        _BYTES < 9,
        *(np.isin(_BYTES, list(signs)) for signs in (b".,", b"!?", b"#*$%&", b"|<>{}[]\\", b"=_~^@/", b"'\"()-:;")),
    ],
    axis=1,
).astype(float)


def statistics(text: bytes) -> list[float]:
    """Lengths, byte-group shares and repetition of words and lines."""
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(len(text), 1)
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n = max(len(words), 1)
    counts = Counter(words)
    used = shares[shares > 0]
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        np.log1p(len(lines)),
        len(set(lines)) / max(len(lines), 1),
        float(-(used * np.log(used)).sum()),
        *(shares @ _GROUPS),
    ]


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth; node i has the children 2i + 1 and 2i + 2."""

    prior: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        n_trees, inner = self.features.shape
        trees, at = np.arange(n_trees), np.zeros((len(rows), n_trees), dtype=int)
        while inner and at.size and at.flat[0] < inner:
            right = np.take_along_axis(rows, self.features[trees, at], 1) > self.cuts[trees, at]
            at = 2 * at + 1 + right
        return 1 / (1 + np.exp(-self.prior - self.leaves[trees, at - inner].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit logistic loss; `labels` are 0 or 1."""
    inner, n_features = 2**DEPTH - 1, rows.shape[1]
    share = labels.mean() if len(labels) else 0.5
    empty = np.zeros((0, inner))
    if not len(labels) or not 0 < share < 1:
        prior = 0.0 if not len(labels) else np.log((share + 1e-3) / (1 - share + 1e-3))
        return BoostedTrees(prior, empty.astype(int), empty, np.zeros((0, inner + 1)))
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T)])
    prior = float(np.log(share / (1 - share)))
    logit = np.full(len(rows), prior)
    features, cuts = np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf)
    leaves = np.zeros((TREES, inner + 1))
    for t in range(TREES):
        p = 1 / (1 + np.exp(-logit))
        gradient, weight, at = labels - p, p * (1 - p), np.zeros(len(rows), int)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            cells = (at - first) * BINS + binned
            sums = [
                np.stack([np.bincount(c, v, width * BINS) for c in cells]).reshape(n_features, width, BINS).cumsum(2)
                for v in (gradient, weight)
            ]
            (left, below), (total, whole) = sums, (s[:, :, -1:] for s in sums)
            gain = left**2 / (below + RIDGE) + (total - left) ** 2 / (whole - below + RIDGE) - total**2 / (whole + RIDGE)
            gain = gain[:, :, :-1].transpose(1, 0, 2).reshape(width, -1)
            feature, cut = np.divmod(gain.argmax(1), BINS - 1)
            split = gain.max(1) > 1e-6
            features[t, first : first + width] = feature
            cuts[t, first : first + width] = np.where(split, edges[feature, cut], np.inf)
            own = at - first
            right = split[own] & (binned[feature[own], np.arange(len(rows))] > cut[own])
            at = 2 * at + 1 + right
        leaf = at - inner
        sums = [np.bincount(leaf, v, inner + 1) for v in (gradient, weight)]
        leaves[t] = LEARNING_RATE * sums[0] / (sums[1] + RIDGE)
        logit += leaves[t, leaf]
    return BoostedTrees(prior, features, cuts, leaves)


def statistics_column(text: str) -> Column:
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measured(utf8(text))


def train(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Fit on `docs` (doc_id, text) with `labels` (doc_id, quality), without held-out ids."""
    usable = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out("doc_id", FOLDS))
    usable = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    # Two numbers a row, and a fixed number of rows, bound what is broadcast and collected.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = rows.select("doc_id", "quality", statistics_column("text").alias("x"))
    rows = rows.groupBy("doc_id").agg(F.min(F.struct("quality", "x")).alias("r")).select("doc_id", "r.*")
    found = rows.toArrow().sort_by("doc_id")
    width = _GROUPS.shape[1] + 9
    x = found["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return fit(x, found["quality"].to_numpy().astype(float))


def score(model: BoostedTrees, text: str = "text") -> Column:
    """The probability that a text is good."""

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t.as_py()) for t in texts]).reshape(len(texts), -1)
        return pa.array(model.predict(rows))

    return quality(utf8(text))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document."""
    docs = documents(spark, root)
    model = train(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    scored = docs.select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, good: float = GOOD) -> DataFrame:
    """`docs` without those that score below `good`."""
    return docs.where(score(train(docs, labels)) >= good)
