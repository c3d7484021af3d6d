"""The language of a text, from a linear-chain conditional random field over its words.

Each word has scores for the languages from features of its spelling (the word itself,
prefixes, suffixes and character pairs, hashed into one table of weights); learned
transitions tie neighbouring words together. Forward-backward gives every word a
distribution over languages; neighbours with the same likeliest language form a passage, so text
in a second language is told apart. A text's language is the one with the most words in its
passages, and its score that language's share.

The field is fitted on a bounded number of documents (`MAX_TRAINING_ROWS`, an equal part for each
language, those with the smallest id hashes), whose words all carry the document's language. Texts are learned from and
labelled whole, in runs of `RUN_WORDS` words. Null texts and texts without a letter get `und` with
score 0, and so do all if nothing is there to learn from. Repeated rows get the same result.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portico.llm.common import documents, held_out

MAX_TRAINING_ROWS = 3_000
#: Words of a text that are labelled together.
RUN_WORDS = 256
WEIGHTS = 1 << 17
FOLDS = 5
UNKNOWN = "und"
#: Words whose scores a worker remembers.
REMEMBERED = 400_000

_LETTER = re.compile(r"[^\W\d_]")
#: A word, or a piece of a long one: texts in scripts without spaces are labelled piece by piece.
_WORD = re.compile(r"\S{1,40}")


def words_of(text: str) -> list[str]:
    return list(map(str.lower, _WORD.findall(text)))


def word_features(word: str) -> list[int]:
    marked = f"<{word}>"
    found = {word, *(marked[:k] for k in (2, 3, 4)), *(marked[-k:] + "$" for k in (2, 3, 4))}
    found.update(marked[k : k + 2] + "+" for k in range(1, len(marked) - 2))
    return [zlib.crc32(f.encode("utf-8", "replace")) % WEIGHTS for f in found]


class WordTable:
    """Numbers distinct words and keeps their features as one flat list."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.features: list[int] = []
        self.owner: list[int] = []

    def look_up(self, words: list[str]) -> np.ndarray:
        for word in set(words).difference(self.number):
            own = word_features(word)
            self.owner += [len(self.number)] * len(own)
            self.features += own
            self.number[word] = len(self.number)
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))


def runs_of(numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut sequences into runs: where each starts in their concatenation, its length, its text."""
    sizes = np.array([len(n) for n in numbers], dtype=np.int64)
    cuts = -(-sizes // RUN_WORDS)
    text = np.repeat(np.arange(len(numbers)), cuts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts = np.repeat(np.cumsum(sizes) - sizes, cuts) + nth * RUN_WORDS
    lengths = np.minimum(sizes[text] - nth * RUN_WORDS, RUN_WORDS)
    order = np.argsort(-lengths, kind="stable")
    return starts[order], lengths[order], text[order]


def forward_backward(
    emissions: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's distribution over labels, and the expected number of each transition.

    Runs come longest first, so the runs that still go on at a step are the first ones.
    `emissions` and `transitions` are positive weights; every step is rescaled to sum to one.
    """
    steps = int(lengths[0]) if len(lengths) else 0
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps)]
    ahead, out, pairs = np.empty_like(emissions), np.empty_like(emissions), np.zeros_like(transitions)
    for t in range(steps):
        at = starts[: active[t]] + t
        a = emissions[at] * (ahead[at - 1] @ transitions if t else 1.0)
        ahead[at] = a / a.sum(1, keepdims=True)
    behind = np.ones((len(starts), emissions.shape[1]))
    for t in reversed(range(steps)):
        at = starts[: active[t]] + t
        b = ahead[at] * behind[: active[t]]
        out[at] = b / b.sum(1, keepdims=True)
        if t:
            later = emissions[at] * behind[: active[t]]
            before = ahead[at - 1]
            scale = np.einsum("ni,ij,nj->n", before, transitions, later)
            pairs += transitions * (before.T @ (later / scale[:, None]))
            b = later @ transitions.T
            behind[: active[t]] = b / b.sum(1, keepdims=True)
    return out, pairs


@dataclass
class LanguageField:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "scores": None}

    def _emissions(self, words: list[str]) -> np.ndarray:
        """Each word's weight for each language; distinct words are scored once."""
        new = list(set(words).difference(self.known))
        if self.scores is None or len(self.known) + len(new) > REMEMBERED:
            self.known, self.scores, new = {}, np.empty((0, len(self.languages)), np.float32), list(set(words))
        if new:
            features = [word_features(w) for w in new]
            ends = np.cumsum([0, *map(len, features)])[:-1]
            sums = np.add.reduceat(self.weights[np.concatenate(features)], ends, axis=0)
            fresh = np.exp(sums - sums.max(1, keepdims=True)) + 1e-6
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, fresh.astype(np.float32)])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, list[list[dict]]]:
        """The language of each text, that language's share of its words, and its passages.

        A passage has a language (lang), its first character's place (start), and its n_chars and
        n_words; it reaches to the next one. Texts without a language have none.
        """
        split = [words_of(t) if t and _LETTER.search(t) else [] for t in texts]
        words, passages = [w for own in split for w in own], [[] for _ in texts]
        if not words or not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), passages
        starts, lengths, _ = runs_of(split)
        found, _ = forward_backward(self._emissions(words), starts, lengths, np.exp(self.transitions))
        language, sizes, n = found.argmax(1), np.array([len(own) for own in split]), len(self.languages)
        text = np.repeat(np.arange(len(texts)), sizes)
        first = np.flatnonzero(np.diff(text * n + language, prepend=-1))
        n_words = np.diff(first, append=len(words))
        for k, lang, size in zip(text[first].tolist(), language[first].tolist(), n_words.tolist()):
            passages[k].append({"lang": self.languages[lang], "start": 0, "n_chars": len(texts[k]), "n_words": size})
        for whole, own in zip(texts, passages):
            if len(own) > 1:
                places, at = [m.start() for m in _WORD.finditer(whole)], 0
                for before, passage in zip(own, own[1:]):
                    at += before["n_words"]
                    passage["start"] = places[at]
                for passage, end in zip(own, [*(p["start"] for p in own[1:]), len(whole)]):
                    passage["n_chars"] = end - passage["start"]
        counts = np.zeros((len(texts), n))
        np.add.at(counts, (text[first], language[first]), n_words)
        names = [self.languages[k] if size else UNKNOWN for k, size in zip(counts.argmax(1), sizes)]
        return names, counts.max(1) / np.maximum(sizes, 1), passages


def fit(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.5) -> LanguageField:
    """Maximise the likelihood of the labels by adaptive gradient steps over batches of runs."""
    languages = sorted(set(labels))
    n, table = len(languages), WordTable()
    model = LanguageField(languages, np.zeros((WEIGHTS, n)), np.zeros((n, n)))
    if n < 2:
        return model
    numbers = [table.look_up(words_of(t)) for t in texts]
    target = np.array([languages.index(x) for x in labels])
    features, owner = np.array(table.features), np.array(table.owner)
    first = np.searchsorted(owner, np.arange(len(table.number)))
    seen_w, seen_t = np.full_like(model.weights, 1e-2), np.full_like(model.transitions, 1.0)
    random = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(texts)), max(len(texts) // 300, 1)):
            own = [numbers[k] for k in batch]
            words = np.concatenate(own)
            starts, lengths, _ = runs_of(own)
            sums = np.add.reduceat(model.weights[features], first, axis=0)[words]
            emissions = np.exp(sums - sums.max(1, keepdims=True)) + 1e-6
            found, pairs = forward_backward(emissions, starts, lengths, np.exp(model.transitions))
            truth = np.repeat(target[batch], [len(o) for o in own])
            found[np.arange(len(words)), truth] -= 1
            by_word = np.stack([np.bincount(words, c, len(table.number)) for c in found.T], 1)[owner]
            step = np.stack([np.bincount(features, c, WEIGHTS) for c in by_word.T], 1) / len(own)
            seen_w += step**2
            model.weights -= rate * step / np.sqrt(seen_w)
            moves = np.bincount(truth[starts], lengths - 1, n)
            step = (pairs - np.diag(moves)) / len(own) + 0.01 * model.transitions
            seen_t += step**2
            model.transitions -= rate * step / np.sqrt(seen_t)
    return model


def train(docs: DataFrame) -> LanguageField:
    """Fit on `docs` (doc_id, text, lang), without held-out ids."""
    usable = docs.where("lang is not null and text is not null").where(~held_out("doc_id", FOLDS))
    languages = usable.select("lang").distinct().count()
    if not languages:
        return fit([], [])
    rows = usable.select("text", "lang", F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash"))
    # Copies of a text count once. Tasks keep their first rows of each language before these meet.
    distinct = rows.groupBy("lang", "text_hash").agg(F.min("id_hash").alias("id_hash"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("id_hash", "text_hash"))
    first = distinct.withColumn("nth", nth).where(F.col("nth") <= max(MAX_TRAINING_ROWS // languages, 1)).drop("nth")
    key = ["lang", "id_hash", "text_hash"]
    found = rows.join(F.broadcast(first), key).dropDuplicates(key).select("text", *key).toArrow()
    found = found.sort_by([(name, "ascending") for name in ("id_hash", "text_hash", "lang")])
    return fit(found["text"].to_pylist(), found["lang"].to_pylist())


def language_columns(model: LanguageField, text: str = "text") -> Column:
    """A struct of lang_pred, score and passages (see `LanguageField.label`)."""
    passage = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("n_chars", pa.int32()), ("n_words", pa.int32())])

    @F.arrow_udf(
        "struct<lang_pred: string, score: double, "
        "passages: array<struct<lang: string, start: int, n_chars: int, n_words: int>>>"
    )
    def language(texts: pa.Array) -> pa.Array:
        names, scores, passages, size = [], [], [], 500
        for k in range(0, len(texts), size):
            found = model.label(texts[k : k + size].to_pylist())
            names += found[0]
            scores.append(found[1])
            passages += found[2]
        columns = [pa.array(names, pa.string()), np.concatenate([[], *scores]), pa.array(passages, pa.list_(passage))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "passages"])

    return language(F.col(text))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents(spark, root)
    model = train(docs)
    found = docs.select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), language_columns(model).alias("l"))
    return found.select("doc_id", "held_out", "l.lang_pred", "l.score")
