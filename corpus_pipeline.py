"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, root), where `docs` is what the stage before kept and `root`
the folder of the raw tables, and returns a DataFrame with the columns of `documents`; the
last returns the kept documents' ids. `run` writes every stage's result as Parquet in the
session's shared checkpoint folder and reads it again for the next one, so a lost executor
costs at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm import byte_bpe, decontamination, quality_model, quality_rules, simhash
from portico.llm.common import documents, shared_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality_model.drop_low_quality(docs, _table(spark, root, "labels"))


def keep_passing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.drop_failing(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, _table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, n_tokens, ids (packed) and whether they decode to the text, of every document."""
    coded = byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), "text")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", same.alias("exact"))


STAGES = [
    ("quality model", keep_good),
    ("quality rules", keep_passing),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in `root`."""
    docs, folder = documents(spark, root), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
