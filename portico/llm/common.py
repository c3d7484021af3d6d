"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words, as a Java and Python regular-expression class.
SPACE = r"[\x20\x09-\x0D]"
#: A character of a word.
WORD = r"[^\x20\x09-\x0D]"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased; null has none.

    `bytes.lower` touches ASCII letters only and `bytes.split` parts at space, tab, line
    feed, vertical tab, form feed and carriage return, so other characters stay whole.
    """
    return text.lower().split() if text else []


def utf8(column: str) -> Column:
    """A string column as bytes, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def held_out(doc_id: str, folds: int) -> Column:
    """True for the documents of fold 0, by the CRC-32 of the id's text (null: no text)."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(folds)) == 0


def fresh(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body) -> Column:
    """`body` of `value`, evaluating `value` once however often `body` uses it.

    Inside a lambda a column expression would be evaluated again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def word_hashes(text: Column) -> Column:
    """The hash of each word of a text, in order, with native functions."""
    return F.transform(F.array_remove(F.split(text, f"{SPACE}+"), ""), lambda word: F.xxhash64(word))


def window_hashes(words: Column, width: int) -> Column:
    """A hash for each run of `width` elements of an array that has at least as many."""
    starts = F.sequence(F.lit(0), F.size(words) - width)
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))


#: What tells a document row: the hash of an id is one-to-one, a null has its own value, and
#: rows that share an id but not the text stay apart.
ROW_KEY = ["id_hash", "text_hash"]


def row_key() -> list[Column]:
    return [F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")]


def select_rows(docs: DataFrame, named: DataFrame, how: str) -> DataFrame:
    """The rows of `docs` that `named` holds by ROW_KEY (left_semi) or doesn't (left_anti)."""
    own = [fresh(docs, name) for name in ROW_KEY]
    marked = docs.withColumns(dict(zip(own, row_key())))
    wanted = named.select(*(F.col(a).alias(b) for a, b in zip(ROW_KEY, own)))
    kept = marked.join(wanted, own, how)
    # Of a chosen row's exact repeats one is enough; the join has already brought them together.
    kept = kept.dropDuplicates(own) if how == "left_semi" else kept
    return kept.select(*docs.columns)


def stored(rows: DataFrame, job: str) -> DataFrame:
    """`rows`, written once and read back, so that Spark knows their size when it plans joins."""
    folder = shared_folder(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder's URI for one run of `job` in the session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"
