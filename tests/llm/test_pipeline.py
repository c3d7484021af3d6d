"""The whole way from documents to token ids, on invented texts with planted faults."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefghio", k=RANDOM.randint(2, 8))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


def test_faulty_documents_go_and_clean_ones_stay(spark, scratch_dir):
    item, clean = prose(30), {k: prose(120) for k in range(60)}
    junk = {k: "$$$ " * 80 + prose(5) for k in range(100, 130)}
    texts = clean | junk | {200: clean[7], 201: clean[9] + " end", 202: f"{prose(90)} {item} {prose(40)}", 203: None, 204: ""}
    docs = [(k, text, "en", "x", len(text or "")) for k, text in texts.items()]
    labels = [(k, int(k in clean), 0) for k in (*clean, *junk)]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert found.keys() == clean.keys()
    assert all(r.exact and r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in found.values())
