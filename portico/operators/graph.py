"""Connected components and lightest spanning forest of an edge table, by contracting the graph.

In every round each vertex moves to its first neighbour in a random but fixed order, and on
to that one's; edges are redrawn between the places reached, and those that have
become loops are dropped. The edges shrink from round to round, dense groups at once, and the
rounds end when none is left. Edges and moves are checkpointed in the session's shared
checkpoint folder, because each is read more than once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(
    vertices: DataFrame, edges: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """(group..., v, component) where component is the smallest v of its component.

    `vertices` has (group..., v); `edges` has (group..., src, dst), taken as undirected;
    both ends of an edge must be vertices. `group` columns keep independent graphs apart
    (for example one graph per trial).
    """
    g = list(group)

    def ordered(v: str) -> Column:
        return F.struct(F.xxhash64(v).alias("h"), F.col(v).alias("v"))

    def drawn(links: DataFrame) -> DataFrame:
        ends = links.select(*g, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return ends.where("a != b").distinct().checkpoint()

    places = vertices.select(*g, "v").distinct().withColumn("place", ordered("v"))
    links = drawn(edges.select(*g, ordered("src").alias("a"), ordered("dst").alias("b")))
    while not links.isEmpty():
        both = links.unionByName(links.select(*g, F.col("b").alias("a"), F.col("a").alias("b")))
        moves = both.groupBy(*g, F.col("a").alias("at")).agg(F.min("b").alias("b"))
        moves = moves.select(*g, "at", F.least("at", "b").alias("to"))
        onward = moves.select(*g, F.col("at").alias("to"), F.col("to").alias("next"))
        moves = moves.join(onward, [*g, "to"]).select(*g, "at", F.col("next").alias("to")).checkpoint()
        for end in ("a", "b"):
            moved = moves.select(*g, F.col("at").alias(end), F.col("to").alias(f"{end}_to"))
            links = links.join(moved, [*g, end])
        links = drawn(links.select(*g, F.col("a_to").alias("a"), F.col("b_to").alias("b")))
        moved = places.join(moves.withColumnRenamed("at", "place"), [*g, "place"], "left")
        places = moved.select(*g, "v", F.coalesce("to", "place").alias("place"))
    names = places.groupBy(*g, "place").agg(F.min("v").alias("component"))
    return places.join(names, [*g, "place"]).select(*g, "v", "component")


def spanning_forest(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The lightest edges that connect what `edges` (group..., src, dst, weight) connects.

    In every round each part of the graph takes its lightest edge to another part, and parts
    joined by such edges become one. Equal weights are told apart by the edges' ends.
    """
    g = list(group)
    edge = F.struct("weight", "src", "dst")
    rest = edges.select(*g, F.col("src").alias("a"), F.col("dst").alias("b"), edge.alias("edge"))
    rest, taken = rest.where("a != b").checkpoint(), []
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(*g, F.col("b").alias("a"), F.col("a").alias("b"), "edge"))
        lightest = both.groupBy(*g, "a").agg(F.min(F.struct("edge", "b")).alias("own"))
        lightest = lightest.select(*g, "a", "own.edge", "own.b").checkpoint()
        taken.append(lightest.select(*g, "edge.*").distinct())
        ends = both.select(*g, F.col("a").alias("v")).distinct()
        parts = connected_components(ends, lightest.select(*g, F.col("a").alias("src"), F.col("b").alias("dst")), g)
        for end in ("a", "b"):
            part = parts.select(*g, F.col("v").alias(end), F.col("component").alias(f"{end}_part"))
            rest = rest.join(part, [*g, end])
        low, high = F.least("a_part", "b_part"), F.greatest("a_part", "b_part")
        rest = rest.where("a_part != b_part").groupBy(*g, low.alias("a"), high.alias("b")).agg(F.min("edge").alias("edge"))
        rest = rest.checkpoint()
    empty = edges.select(*g, "weight", "src", "dst").limit(0)
    return reduce(DataFrame.unionByName, taken, empty).select(*g, "src", "dst", "weight")
