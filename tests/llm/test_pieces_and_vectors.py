"""Piece encoding, whitening and hard negatives on small tables made for the test.

The texts and vectors are invented; odd rows are nulls, empty values, repeats and clashing names.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from portico.llm import hard_negatives, piece_bpe, whitening
from portico.llm.vectors import exact_product

RANDOM = random.Random(8)
PARTS = ["the", "ing", "ation", "e", "s", " ", " ", "  ", "\n", "½", "².", "▁", "中", "x", "12", "..", "🙂", "́", "<s>", "ñ", "\t", "\x00", "_"]
EMBEDDINGS = "vec_id long, embedding array<float>, label int, score string, POINT int"


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL_FILE)


def test_pieces_equal_the_library(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = ["".join(RANDOM.choices(PARTS, k=RANDOM.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", " ", "a", "a", "Output Queue XXXX", " " * 700, "½" + " " * 33 + "½", "the" * 5000, "aaaa" * 90]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in piece_bpe.encode_documents(docs, model_path).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        want = library.encode(text or "")
        assert np.frombuffer(rows[k].ids, "<u4").tolist() == want
        assert bytes(rows[k].listed).decode() == ",".join(map(str, want))
        assert bytes(rows[k].decoded).decode() == library.decode(want)


def test_piece_digests_of_a_table(spark, model_path, scratch_dir):
    texts = ["The end.", None]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    ids = sentencepiece.SentencePieceProcessor(model_file=model_path).encode("The end.")
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), "The end.", "")]
    found = sorted(map(tuple, piece_bpe.document_pieces(spark, scratch_dir).collect()))
    assert found == [(0, len(ids), digest[0], digest[1]), (1, 0, digest[2], digest[2])]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], EMBEDDINGS)


def odd_vectors(n: int, width: int) -> list[tuple]:
    """Vectors with copies, ties and a short one, and some that take no part."""
    draw = np.random.default_rng(n)
    rows = [(k, draw.normal(size=width).round(2).tolist(), k % 3) for k in range(n)]
    rows += [(n + k, rows[0][1], 1) for k in range(9)] + [(n + 20, [0.5], 2), (n + 21, rows[1][1], 0)]
    return rows + [(900, None, 1), (901, [None] * width, 1), (902, [float("nan")] * width, 1), (903, [float("inf")] * width, 1)]


def complete(rows: list[tuple], scale: int) -> np.ndarray:
    width = max(len(v) for _, v, _ in rows)
    return np.floor(scale * np.array([[*np.float32(v), *[0] * (width - len(v))] for _, v, _ in rows], float)).astype(np.int64)


def test_whitening_equals_a_plain_decomposition(spark):
    rows = odd_vectors(60, 12)
    found = {r.vec_id: r for r in whitening.whiten(vectors(spark, rows), 5).collect()}
    used = rows[:-4]
    assert found.keys() == {i for i, _, _ in used}
    x = complete(used, 1024) + whitening.OFFSET
    n, total = len(x), x.sum(0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (x - total / n) @ axes[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    got = np.array([found[i].whitened for i, _, _ in used])
    assert np.abs(got) == pytest.approx(np.abs(plain), abs=1e-9)
    assert [int(found[i].deviation) for i, _, _ in used] == ((n * x - total) ** 2).sum(1).tolist()
    assert found[0].explained == pytest.approx((variances[::-1] / variances.sum())[:5])
    assert found[0].identity_error < 1e-12


def test_repeated_variances_and_flat_directions(spark):
    """Two equal roots share a plane; directions without variance have no component."""
    rows = [(k, v, 0) for k, v in enumerate([[1, 0, 0, 7], [-1, 0, 0, 7], [0, 1, 0, 7], [0, -1, 0, 7]])]
    found = whitening.whiten(vectors(spark, [(i, list(map(float, v)), k) for i, v, k in rows])).collect()
    assert {len(r.whitened) for r in found} == {2}
    assert np.cov(np.array([r.whitened for r in found]).T, bias=True) == pytest.approx(np.eye(2), abs=1e-12)
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0], 0)] * 3)).isEmpty()
    assert whitening.whiten(vectors(spark, [])).isEmpty()


def test_characteristic_polynomial_and_its_roots(spark):
    base = np.random.default_rng(4).integers(-3, 4, (7, 5)).astype(object)
    matrix = base @ base.T  # of rank five
    found = whitening.characteristic_polynomial(spark, matrix)
    assert np.array(found[::-1], float) == pytest.approx(np.poly(matrix.astype(float)), abs=0.01, rel=1e-6)
    roots = whitening.largest_roots(found, 7)
    assert len(roots) == 5
    want = np.linalg.eigvalsh(matrix.astype(float))[::-1][:5]
    assert [r / 2**whitening.ROOT_BITS for r, _ in roots] == pytest.approx(want)
    assert whitening.largest_roots([-8, 12, -6, 1], 2) == [(2 << whitening.ROOT_BITS, 3)]


def test_exact_products_of_large_numbers():
    a = np.array([[2**40, 3]], object)
    assert exact_product(a, a.T)[0, 0] == 2**80 + 9


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    points = complete(rows, hard_negatives.SCALE)
    out = set()
    for a, (anchor, _, own) in enumerate(rows):
        if anchor % every:
            continue
        scores = (points @ points[a]).tolist()
        ranked = sorted((-s, i, label) for s, (i, _, label) in zip(scores, rows) if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == own][:5]:
            near = [(s, i) for s, i, label in ranked if label != own and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(anchor, positive, k, i, -p, -s) for k, (s, i) in enumerate(near[:5], 1)}
    return out


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    rows = odd_vectors(300, 6)
    more = [(5000, rows[3][1], None), (None, rows[3][1], 1), rows[7]]
    found = hard_negatives.mine_hard_negatives(vectors(spark, rows + more), F.col("vec_id") % 20 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == plain_negatives(rows[:-4], 20)


def test_boxes_hold_their_rows_and_are_passed_over():
    points = np.random.default_rng(2).integers(-99, 99, (2000, 3)).astype(float)
    points = points[hard_negatives.packed_order(points, 256)]
    tree = hard_negatives.Tree(points, np.zeros(2000, int), np.arange(2000))
    for low, high in tree.levels:
        assert (low <= high).all()
    one = np.ones(1, np.int64)
    asked = hard_negatives.Queries(points[:1], one, -one, one * 9000, one * 10**6, False, 3)
    wanted, most = asked.promising(np.array([0]), *tree.levels[0])
    scores = points @ points[0]
    for leaf in range(len(tree.levels[0][0])):
        inside = scores[leaf * 256 : (leaf + 1) * 256]
        assert inside.max() <= most[0, leaf]
        assert wanted[0, leaf] or inside.max() < 9000
    assert not wanted.all()


def test_hard_negatives_of_few_rows(spark):
    for rows in ([], [(0, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 1)], [(0, [], 0), (1, [], 0), (2, [], 1)]):
        found = hard_negatives.mine_hard_negatives(vectors(spark, rows), F.col("vec_id") == 0).collect()
        assert set(map(tuple, found)) == ({(0, 1, 1, 2, 0, 0)} if len(rows) == 3 else set())
