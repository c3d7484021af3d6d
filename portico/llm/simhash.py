"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of the text's
word shingles. Texts whose fingerprints differ in few bits are linked. To find them without
comparing everything, the fingerprint is cut into segments. If two fingerprints differ in at
most d bits, one of their s segments differs in at most d // s, so it is enough to look up
every value within that small Hamming ball of each segment in a table of segment values, and
to check the whole distance of what is found there.

Exact copies share a fingerprint and are searched once. Within a table cell, fingerprints near
the cell's smallest member are linked to that member instead of to each other, so a dense
group of near copies gives links in proportion to its size, not its square.

Null and empty texts, and texts without words, have fingerprint 0 and are linked like others.
Repeated rows fall into one group. Rows without an id belong to groups, but never name one
unless the whole group has no id. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.common import documents, lower_words, row_key, select_rows, utf8
from portico.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 3
#: Shingles hashed at a time, which bounds memory on very long texts.
CHUNK = 1 << 16

#: bits[b] = the eight bits of byte b, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)
_COLUMN = np.arange(8) * 256


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text."""
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0)
    starts, ends = starts[: last + 1], ends[-last - 1 :]
    counts = np.zeros((8, 256))
    for k in range(0, last + 1, CHUNK):
        spans = zip(starts[k : k + CHUNK].tolist(), ends[k : k + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        cells = (hashes.view(np.uint8).reshape(-1, 8) + _COLUMN).ravel()
        counts += np.bincount(cells, minlength=2048).reshape(8, 256)
    majority = 2 * (counts @ _BITS) > last + 1
    return int(np.packbits(majority.ravel(), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long with the same bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return simhash(utf8(text))


def near_fingerprints(
    prints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """Links (src, dst) that connect all `fp` values within `max_distance` bits.

    `prints` has distinct values in `fp`. Two values within the distance are either linked
    or both linked to a third one within the distance of each.
    """
    width = -(-64 // segments)
    radius, rest = divmod(max_distance, segments)
    cells, probes = [], []
    for k in range(segments):
        bits = min(width, 64 - k * width)
        value = F.shiftrightunsigned("fp", k * width).bitwiseAND(F.lit((1 << bits) - 1))
        # Beyond the first rest + 1 segments one bit less will do: else the sum were too large.
        reach = radius if k <= rest else radius - 1
        ball = [sum(1 << b for b in flips) for n in range(reach + 1) for flips in combinations(range(bits), n)]
        key = F.lit(k << width) + value
        cells.append(key)
        probes += [key.bitwiseXOR(F.lit(mask)) for mask in ball]
    table = prints.select(F.col("fp").alias("dst"), F.explode(F.array(*cells)).alias("cell"))
    heads = table.groupBy("cell").agg(F.min("dst").alias("head"))
    table = table.join(heads, "cell").checkpoint()
    wanted = prints.select(F.col("fp").alias("src"), F.explode(F.array(*probes)).alias("cell"))

    def far(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) > max_distance

    return (
        wanted.join(table, "cell")
        .where((F.col("src") != F.col("dst")) & ~far("src", "dst"))
        .where((F.col("dst") == F.col("head")) | far("src", "head") | far("dst", "head"))
        .select("src", "dst")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """One row per row of `docs` (doc_id, text), with its group.

    doc_id, fp, component_id (the group's smallest doc_id), id_hash and text_hash (which tell
    the row), and `chosen`, true for the row that stands for its group: the one with the
    smallest doc_id, and of several texts under that id the one with the smallest hash.
    """
    rows = docs.select(
        "doc_id",
        *row_key(),
        fingerprint_column("text", shingle_words).alias("fp"),
    ).checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash"))
    prints = rows.groupBy("fp").agg(first.alias("first")).checkpoint()
    links = near_fingerprints(prints.select("fp"), max_distance, segments).checkpoint()
    ends = links.select(F.col("src").alias("v")).union(links.select("dst")).distinct()
    groups = connected_components(ends, links).withColumnRenamed("v", "fp")
    named = prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    heads = named.groupBy("component").agg(F.min("first").alias("head"))
    named = named.join(heads, "component").select("fp", "head")
    same = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_hash") == F.col("head.text_hash"))
    return rows.join(named, "fp").select(
        "doc_id", "fp", F.col("head.doc_id").alias("component_id"), "id_hash", "text_hash", same.alias("chosen")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """`docs` with one document of each near-duplicate group."""
    return select_rows(docs, near_duplicate_groups(docs, **settings).where("chosen"), "left_semi")
