"""Benchmark items inside longer documents, by MinHash containment search.

An item is found in a document if at least `threshold` of the item's distinct word shingles
occur there. Items are partitioned by size. Within a partition an item is sketched by its
smallest shingle hashes, as many as the partition's largest item may lack and one more, so a
document that holds the item holds at least one hash of the sketch: no match is missed. What a
sketch finds is verified by counting all of the item's shingles in the document.

The documents are read once for each block of items, and only the sketches' hashes of a bounded
number of shingles are broadcast. The items' shingles are joined to what the sketches find.

Texts are lower-cased and parted at ASCII white space. An item with fewer words than a shingle
has one shingle, the whole sequence, and documents are also cut into runs of such items' lengths,
so it is found wherever its words stand together. Null and empty texts have none and match nothing. Repeated document rows match alike
and give one result row for each document id, text and item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.common import ROW_KEY, documents, let, row_key, select_rows, stored, window_hashes, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Sketch hashes that are broadcast together: some tens of MB.
BLOCK_HASHES = 1_000_000


def shingles(text: Column, widths: list[int]) -> Column:
    """The hashes of a text's runs of so many words, repeats included."""

    def hashes(words: Column) -> Column:
        none = F.array().cast("array<bigint>")
        return F.concat(*(F.when(F.size(words) >= k, window_hashes(words, k)).otherwise(none) for k in widths))

    return let(_words(text), hashes)


def _words(text: Column) -> Column:
    return word_hashes(F.lower(F.coalesce(text, F.lit(""))))


def sketch_items(items: DataFrame, threshold: float = CONTAINMENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """item_id, run (words in a shingle), item (its sorted distinct shingles), n_shingles, and sketch, of items with words."""
    sized = items.select("item_id", "text", F.least(F.size(_words(F.col("text"))), F.lit(width)).alias("run"))
    own = F.coalesce(*(F.when(F.col("run") == k, shingles(F.col("text"), [k])) for k in range(1, width + 1)))
    sized = sized.where("run > 0").select("item_id", "run", F.sort_array(F.array_distinct(own)).alias("item"))
    sized = sized.withColumn("n_shingles", F.size("item"))
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    may_lack = F.floor(largest * F.lit(1 - threshold) + F.lit(1e-9)).cast("int")
    return sized.withColumn("sketch", F.slice("item", 1, may_lack + 1))


def find_items(
    docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Every document (doc_id, text) that holds an item (item_id, text), and how much of it.

    id_hash, text_hash, doc_id, item_id, n_shingles, n_found and containment.
    """
    sketched = stored(sketch_items(items, threshold, width), "sketches")
    hashes = sketched.select("item_id", F.xxhash64("item").alias("item_hash"), F.explode("sketch").alias("hash"))
    blocks = max(-(-hashes.count() // BLOCK_HASHES), 1)
    widths = sorted(r.run for r in sketched.select("run").distinct().collect()) or [width]
    shingled = docs.select("doc_id", *row_key(), shingles(F.col("text"), widths).alias("own"))
    shingled = shingled.select("*", F.explode(F.array_distinct("own")).alias("hash"))
    whole = sketched.select(F.xxhash64("item").alias("item_hash"), "item", "n_shingles").dropDuplicates(["item_hash"])

    def search(block: int) -> DataFrame:
        part = hashes.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == block)
        found = F.size(F.array_intersect("own", "item"))
        hits = shingled.join(F.broadcast(part), "hash").join(whole, "item_hash").withColumn("n_found", found)
        return hits.where(F.col("n_found") >= F.col("n_shingles") * F.lit(threshold) - F.lit(1e-9))

    hits = reduce(DataFrame.union, map(search, range(blocks)))
    keys = [*ROW_KEY, "doc_id", "item_id", "n_shingles", "n_found"]
    return hits.select(*keys).distinct().withColumn("containment", F.col("n_found") / F.col("n_shingles"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that the documents hold."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return find_items(documents(spark, root), items).drop(*ROW_KEY)


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """`docs` without those that hold an item."""
    found = find_items(docs, items, **settings).select(*ROW_KEY).distinct()
    return select_rows(docs, stored(found, "leaks"), "left_anti")
