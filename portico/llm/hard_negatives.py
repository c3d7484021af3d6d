"""Hard negatives for embeddings: other labels' rows that score close to a positive.

Vectors are made whole numbers, and a row's score for an anchor is their inner product. Two
searches find, for every anchor, its best rows of the same label, and then for each of these the
best rows of other labels that score nearly as high. Both go through an R-tree packed by
sort-tile-recursion: the rows are sorted by one coordinate and cut into slabs of equal size, each
slab is sorted by the next coordinate and cut again. A box around a node's rows bounds each
coordinate, and so each term of the inner product with an anchor; the bounds add up to an interval
that holds the scores of all rows inside. The nodes wait in a queue, most promising first, and
those whose interval lies outside an anchor's window or strictly below its worst row so far are
passed over.

Spark cuts the upper slabs into tiles, and tasks pack each tile into a tree, which is stored once
for both searches. Tasks read the anchors in blocks, search their tiles for a whole block at a
time, and keep a few rows for each anchor, which are ranked over all tiles at the end. Ties are cut
by a hash of the id, so many equal vectors fill several tiles.

Scores must fit a long. Rows with a null id, label or vector, or with null or non-finite entries, take no part. Of several
rows under one id the one with the smallest label, then vector, does. Shorter vectors count as
ending in zeros. Anchors without another row of their label, and empty tables, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portico.llm.common import shared_folder
from portico.llm.vectors import is_complete, scaled_integers

SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative's score in percent of the positive's: at least and at most.
WINDOW = (80, 100)
#: Rows of a tile, of a leaf of its tree, and nodes below an inner node.
TILE_ROWS, LEAF_ROWS, FANOUT = 4096, 256, 8
#: Queries searched together.
BLOCK = 2048

_NONE = np.iinfo(np.int64).min
_FOUND = "anchor_id long, bound long, id long, score long"


def packed_order(points: np.ndarray, leaf: int = LEAF_ROWS) -> np.ndarray:
    """An order of the rows whose runs of `leaf` lie close together, by sort-tile-recursion."""
    spread = np.argsort(-(points.max(0) - points.min(0)), kind="stable")[:3]

    def pack(rows: np.ndarray, coordinates: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= leaf or not len(coordinates):
            return [rows]
        slabs = ceil(ceil(len(rows) / leaf) ** (1 / len(coordinates)))
        size = ceil(len(rows) / slabs / leaf) * leaf
        rows = rows[np.argsort(points[rows, coordinates[0]], kind="stable")]
        return [part for k in range(0, len(rows), size) for part in pack(rows[k : k + size], coordinates[1:])]

    return np.concatenate(pack(np.arange(len(points)), spread))


class Tree:
    """Rows in packed order under levels of bounding boxes; level 0 holds the leaves' boxes."""

    def __init__(self, points: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        self.points, self.labels, self.ids = points, labels, ids
        starts = np.arange(0, len(points), LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))


class Queries:
    """Vectors that look for the best rows with scores from `low` to `high`.

    Rows must have the query's own label (`same`) or another one, and another id.
    """

    def __init__(self, points: np.ndarray, labels: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, count: int):
        self.points, self.labels, self.ids, self.same = points, labels, ids, same
        self.up, self.down = np.maximum(points, 0), np.minimum(points, 0)
        self.low, self.high = low, high
        self.scores = np.full((len(points), count), _NONE)
        self.found = np.zeros((len(points), count), np.int64)

    def promising(self, own: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For queries `own` and boxes: whether a box may hold a wanted row, and the highest score in it."""
        up, down = self.up[own], self.down[own]
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        wanted = np.maximum(self.low[own], self.scores[own, -1])[:, None]
        return (most >= wanted) & (least <= self.high[own][:, None]), most

    def take(self, own: np.ndarray, tree: Tree, rows: slice) -> None:
        """Keep the best of what queries `own` had and a leaf's rows."""
        scores = (self.points[own] @ tree.points[rows].T).astype(np.int64)
        floor = np.maximum(self.low[own], self.scores[own, -1])[:, None]
        fits = (scores >= floor) & (scores <= self.high[own][:, None])
        fits &= (self.labels[own][:, None] == tree.labels[rows]) == self.same
        fits &= self.ids[own][:, None] != tree.ids[rows]
        query, row = np.nonzero(fits)
        if not len(query):
            return
        touched, count = np.unique(query), self.scores.shape[1]
        query = np.concatenate([query, np.repeat(touched, count)])
        score = np.concatenate([scores[fits], self.scores[own[touched]].ravel()])
        found = np.concatenate([tree.ids[rows][row], self.found[own[touched]].ravel()])
        order = np.lexsort((found, ~score, query))
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < count
        self.scores[own[query[best]], place[best]] = score[best]
        self.found[own[query[best]], place[best]] = found[best]

    def search(self, trees: list[Tree]) -> None:
        """Best-first through all trees at once; a node waits with the queries that it may serve."""
        queue: list = []

        def put(tree: Tree, level: int, nodes: range, own: np.ndarray) -> None:
            low, high = (side[nodes.start : nodes.stop] for side in tree.levels[level])
            wanted, most = self.promising(own, low, high)
            for k in np.flatnonzero(wanted.any(0)).tolist():
                mine = wanted[:, k]
                heappush(queue, (-most[mine, k].max(), len(pushed), tree, level, nodes[k], own[mine]))
                pushed.append(None)

        pushed: list[None] = []
        for tree in trees:
            put(tree, len(tree.levels) - 1, range(1), np.arange(len(self.points)))
        while queue:
            _, _, tree, level, node, own = heappop(queue)
            low, high = (side[node : node + 1] for side in tree.levels[level])
            own = own[self.promising(own, low, high)[0][:, 0]]
            if not len(own):
                continue
            if level:
                put(tree, level - 1, range(node * FANOUT, min((node + 1) * FANOUT, len(tree.levels[level - 1][0]))), own)
            else:
                self.take(own, tree, slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS))


def _with_tiles(rows: DataFrame, tiles: int) -> DataFrame:
    """`rows` (id, label, point) with slab and tile, `tiles` of them in all or a few more."""
    slabs = ceil(tiles**0.5)

    def place(coordinate: int) -> Column:
        # Entries are whole numbers, so a fraction made from the id tells equal ones apart.
        fraction = F.pmod(F.xxhash64("id", F.lit(coordinate)), F.lit(1 << 20)) / (1 << 20)
        return F.coalesce(F.get("point", F.lit(coordinate)), F.lit(0)) + fraction

    def cuts(value: str, parts: int) -> Column:
        return F.percentile_approx(value, [k / parts for k in range(1, parts)] or [1.0], 100 * parts).alias("cuts")

    placed = rows.withColumns({"first": place(0), "second": place(1)})
    # As many numbers as the root of the number of tiles.
    between = placed.agg(cuts("first", slabs)).first()[0] or []
    placed = placed.withColumn("slab", F.size(F.filter(F.lit(between).cast("array<double>"), lambda b: b < F.col("first"))))
    each = placed.groupBy("slab").agg(cuts("second", ceil(tiles / slabs)))
    tile = F.size(F.filter("cuts", lambda b: b < F.col("second")))
    return placed.join(each, "slab").select("id", "label", "point", "slab", tile.alias("tile"))


def pack_trees(rows: DataFrame) -> DataFrame:
    """One row a tile of `rows` (id, label, point): the points, labels and ids of its rows in packed order."""
    size = F.max(F.size("point")), F.max(F.array_max(F.transform("point", F.abs)))
    n, width, largest = rows.agg(F.count("*"), *size).first()
    width, largest, tiles = width or 0, largest or 0, max(ceil(n / TILE_ROWS), 1)
    kind = np.min_scalar_type(-largest - 1).str
    # Inner products of whole numbers are exact in floats as long as they stay below 2**53.
    exact = largest**2 * width < 2**53

    def pack(tile: pa.Table) -> pa.Table:
        points = matrix(tile["point"].combine_chunks(), width)
        order = packed_order(points)
        labels, ids = (tile[c].to_numpy()[order].tobytes() for c in ("label", "id"))
        return pa.table({"points": [points[order].astype(kind).tobytes()], "labels": [labels], "ids": [ids], "kind": [kind], "width": [width], "exact": [exact]})

    schema = "points binary, labels binary, ids binary, kind string, width long, exact boolean"
    trees = _with_tiles(rows, tiles).groupBy("slab", "tile").applyInArrow(pack, schema)
    # A tile is a small row but much work, so tiles are dealt out evenly.
    return trees.repartition(tiles).checkpoint()


def matrix(points: pa.Array, width: int) -> np.ndarray:
    found = scaled_integers(points, 1)
    return np.pad(found, ((0, 0), (0, width - found.shape[1])))


def _unpack(row: dict) -> Tree:
    labels, ids = np.frombuffer(row["labels"], np.int64), np.frombuffer(row["ids"], np.int64)
    points = np.frombuffer(row["points"], row["kind"]).reshape(len(ids), row["width"])
    return Tree(points.astype(float if row["exact"] else object), labels, ids)


def search(trees: DataFrame, queries: DataFrame, same: bool, count: int) -> DataFrame:
    """The best `count` rows for each query (anchor_id, label, point, low, high), by falling score, then id.

    anchor_id, bound (the query's `high`), id, score and rank.
    """
    folder = shared_folder(trees.sparkSession, "anchors")
    queries.write.parquet(folder)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            own = [_unpack(row) for row in batch.to_pylist()]
            for block in ds.dataset(path, filesystem=store, format="parquet").to_batches(batch_size=BLOCK):
                if not len(block):
                    continue
                points = matrix(block["point"], own[0].points.shape[1]).astype(own[0].points.dtype)
                label, anchor, low, high = (block[c].to_numpy() for c in ("label", "anchor_id", "low", "high"))
                asked = Queries(points, label, anchor, low, high, same, count)
                asked.search(own)
                query, place = np.nonzero(asked.scores > _NONE)
                columns = [anchor[query], high[query], asked.found[query, place], asked.scores[query, place]]
                yield pa.record_batch(columns, names=["anchor_id", "bound", "id", "score"])

    best = Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "id")
    return trees.mapInArrow(look, _FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    *,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `embeddings` has vec_id, embedding and label; `anchors` tells, by vec_id, which rows are anchors.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_complete("embedding")
    point = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    rows = embeddings.where(usable).select("vec_id", F.struct(F.col("label").cast("long").alias("label"), point.alias("point")).alias("own"))
    rows = rows.groupBy("vec_id").agg(F.min("own").alias("own")).select("vec_id", F.col("vec_id").alias("id"), "own.*").checkpoint()
    trees = pack_trees(rows.drop("vec_id"))
    asking = rows.where(anchors).select(F.col("id").alias("anchor_id"), "label", "point")
    least, most = F.lit(_NONE).alias("low"), F.lit(np.iinfo(np.int64).max).alias("high")
    near = search(trees, asking.select("*", least, most), True, positives)
    near = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low, high = (F.col("positive_score") * share for share in window)
    # A window from low to high percent holds no score where the positive's own is negative.
    bounds = near.select("anchor_id", F.ceil(low / 100).alias("low"), F.floor(high / 100).alias("high")).where("low <= high").distinct()
    far = search(trees, asking.join(bounds, "anchor_id"), False, negatives)
    far = far.select("anchor_id", F.col("bound").alias("high"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.withColumn("high", F.floor(high / 100)).join(far, ["anchor_id", "high"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def vector_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with one in seven labels moved on as label noise."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)
