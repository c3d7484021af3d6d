"""Log-probabilities of texts from an n-gram trie in memory-mapped levels.

The first level is the vocabulary: sorted word hashes with their counts. In a further level
the children of an n-gram lie together, sorted by word id; where each n-gram's children start
is a monotone sequence, kept in Elias-Fano code. A child is found by a successor search among
its context's children only, and its place is the context of the next level. With every child
goes the quantised discounted probability of its word in that context, and with every context
the mass left for other words, which goes to the shorter context (absolute discounting). The
shortest one is the add-0.1 unigram estimate with one share for all unknown words.

All counts are taken over the whole training texts by Spark, and every n-gram is kept, also
those seen once. Each level is cut into shards of bounded size, written by tasks to a folder that
all executors reach, and mapped, not loaded, where texts are scored. A context occurs as often as
words follow it, so the counts of one level tell where to cut the next: every task sends its sums
straight to the shards they belong to.

A text's tokens are its words, with A-Z lower-cased, and one end. Null and empty texts have
the end alone. Repeated rows count, and are scored, as often as they occur. Without training
texts every token has probability one over the size of an empty vocabulary and its unknown.
"""

from __future__ import annotations

import functools
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.common import documents, held_out, lower_words, shared_folder, utf8
from portico.sources.scratch import free_disk

ORDER = 3
DISCOUNT = 0.75
SMOOTHING = 0.1
FOLDS = 10
#: Nodes of a shard; below the first level, training tokens that its n-grams end at.
SHARD_NODES = 2_000_000
#: Documents looked at together, and (key, count) pairs summed in a task before they leave it.
ROWS, PAIRS = 1_000, 3_000_000
#: Word ids that a worker remembers.
REMEMBERED = 1_000_000
#: Probabilities are kept as steps of 1/3000 of a natural logarithm, down to e^-21.
STEPS = 3000.0

#: Stands for the end of a text: no word contains white space.
END = b" "


def quantise(p: np.ndarray) -> np.ndarray:
    """Codes of probabilities; the largest code is kept for zero."""
    return np.where(p > 0, np.clip(np.round(-np.log(np.maximum(p, 1e-30)) * STEPS), 0, 65534), 65535).astype(np.uint16)


def restore(code: np.ndarray) -> np.ndarray:
    return np.where(code == 65535, 0.0, np.exp(code / -STEPS))


class EliasFano:
    """A monotone sequence: low bits packed, high bits in unary with a count for each 64 bits."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, before: np.ndarray):
        self.low_bits, self.low, self.high, self.before = low_bits, low, high, before

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        bits = max(int(values[-1]) // len(values), 1).bit_length() - 1
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        places = (values >> np.uint64(bits)).astype(np.int64) + np.arange(len(values))
        unary = np.zeros(int(places[-1]) + 1, np.uint8)
        unary[places] = 1
        low, high = (_words(np.packbits(b.ravel(), bitorder="little")) for b in (low, unary))
        ones = np.bitwise_count(high).astype(np.int64)
        return cls(bits, low, high, np.cumsum(ones) - ones)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.before, i, side="right") - 1
        rest, word, place = i - self.before[at], self.high[at], at * 64
        for half in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(word & np.uint64((1 << half) - 1))
            beyond = rest >= ones
            rest = rest - np.where(beyond, ones, 0)
            word = np.where(beyond, word >> np.uint64(half), word)
            place = place + half * beyond
        if not self.low_bits:
            return place - i
        start = i * self.low_bits
        cell, shift = start >> 6, (start & 63).astype(np.uint64)
        spill = self.low[cell + 1] << np.uint64(1) << (np.uint64(63) - shift)
        low = (self.low[cell] >> shift | spill) & np.uint64((1 << self.low_bits) - 1)
        return (place - i << self.low_bits) + low.astype(np.int64)


def _words(packed: np.ndarray) -> np.ndarray:
    """Bytes as 64-bit words, with a spare one at the end."""
    return np.pad(packed, (0, -len(packed) % 8 + 8)).view(np.uint64)


class Shard(NamedTuple):
    """Some of a level's nodes, in files of this name.

    `first` is the first word hash, or the first context; `offset` the first node's place.
    `cuts` are the nodes at which the next level's shards begin.
    """

    name: str
    first: int
    nodes: int
    total: int
    low_bits: int
    cuts: list[int]
    offset: int = 0


def _cut(values: np.ndarray, firsts: list[int]) -> Iterator[slice]:
    """Slices of sorted `values` from each first value to the next."""
    ends = [*np.searchsorted(values, firsts).tolist(), len(values)]
    yield from map(slice, ends, ends[1:])


@dataclass
class Trie:
    folder: str
    levels: list[list[Shard]] = field(default_factory=list)
    known: dict[bytes, int] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def add_level(self, shards: Iterable[Shard]) -> None:
        placed, offset = [], 0
        for shard in sorted(shards, key=lambda s: s.first):
            placed.append(shard._replace(offset=offset))
            offset += shard.nodes
        self.levels.append(placed)

    @property
    def tokens(self) -> int:
        """Training tokens."""
        return sum(s.total for s in self.levels[0])

    @property
    def vocabulary(self) -> int:
        return sum(s.nodes for s in self.levels[0])

    def _array(self, shard: Shard, part: str, kind: str) -> np.ndarray:
        return _mapped(f"{self.folder}/{shard.name}.{part}", kind)

    def word_ids(self, words: list[bytes]) -> np.ndarray:
        """The words' places in the vocabulary, -1 for unknown ones."""
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set(words))
        hashes, back = np.unique(_hashes(new), return_inverse=True)
        places = np.full(len(hashes), -1)
        for shard, own in zip(self.levels[0], _cut(hashes, [s.first for s in self.levels[0]])):
            table = self._array(shard, "hashes", "<i8")
            found = np.minimum(np.searchsorted(table, hashes[own]), len(table) - 1)
            places[own] = np.where(table[found] == hashes[own], found + shard.offset, -1)
        self.known.update(zip(new, places[back].tolist()))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """How often the words with ascending ids occur; 0 for -1."""
        out = np.zeros(len(ids), np.int64)
        for shard, own in zip(self.levels[0], _cut(ids, [s.offset for s in self.levels[0]])):
            out[own] = self._array(shard, "counts", "<i8")[ids[own] - shard.offset]
        return out

    def follow(self, level: int, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For words after contexts: their places (-1 if not kept), discounted probabilities,
        and what the contexts leave to the shorter ones (all of it for the context -1)."""
        keys, back = np.unique(np.where(contexts < 0, -1, contexts << 32 | words & WORD_MASK), return_inverse=True)
        contexts, words = keys >> 32, keys & WORD_MASK
        place, p, rest = np.full(len(keys), -1), np.zeros(len(keys)), np.ones(len(keys))
        for shard, own in zip(self.levels[level], _cut(contexts, [s.first for s in self.levels[level]])):
            left = self._array(shard, "rest", "<u2")
            own = slice(own.start, own.start + int(np.searchsorted(contexts[own] - shard.first, len(left))))
            if own.start == own.stop:
                continue
            children, context, word = self._array(shard, "words", "<u4"), contexts[own] - shard.first, words[own]
            parts = (self._array(shard, part, kind) for part, kind in (("low", "<u8"), ("high", "<u8"), ("before", "<i8")))
            starts = EliasFano(shard.low_bits, *parts)
            lower, end = starts[context], starts[context + 1]
            upper = end.copy()
            while len(open_ := np.flatnonzero(lower < upper)):
                middle = (lower[open_] + upper[open_]) // 2
                smaller = children[middle] < word[open_]
                lower[open_] = np.where(smaller, middle + 1, lower[open_])
                upper[open_] = np.where(smaller, upper[open_], middle)
            hit = (lower < end) & (children[np.minimum(lower, len(children) - 1)] == word)
            place[own] = np.where(hit, lower + shard.offset, -1)
            codes = self._array(shard, "p", "<u2")[np.where(hit, lower, 0)]
            p[own], rest[own] = np.where(hit, restore(codes), 0), restore(left[context])
        return place[back], p[back], rest[back]

    def token_probabilities(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's count, base probability and smoothed probability; texts begin at `starts`."""
        distinct, back = np.unique(ids, return_inverse=True)
        counts = self.counts(distinct)[back]
        base = (counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.vocabulary + 1))
        p, place = base, ids
        for level in range(1, len(self.levels)):
            place, own, rest = self.follow(level, _previous(place, starts), ids)
            p = own + rest * p
        return counts, base, p


WORD_MASK = (1 << 32) - 1


def pack(values: np.ndarray) -> bytes:
    """64-bit integers in few bytes: equal bytes of neighbours lie together and are compressed."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_buffer()
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<i8").ravel()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w, 42) for w in words], np.uint64).view(np.int64)


def _previous(places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The place before each token, -1 where a text begins."""
    before = np.roll(places, 1)
    before[starts] = -1
    return before


@functools.lru_cache(maxsize=4096)
def _mapped(uri: str, kind: str) -> np.ndarray:
    store, path = fs.FileSystem.from_uri(uri)
    local = isinstance(store, fs.LocalFileSystem)
    source = pa.memory_map(path) if local else store.open_input_file(path)
    return np.frombuffer(source.read_buffer(), dtype=kind)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray]]:
    """Some documents at a time: the rows, all their tokens, and the number of each one's."""
    for batch in batches:
        for k in range(0, len(batch), ROWS):
            rows = batch.slice(k, ROWS)
            texts = [[*lower_words(t), END] for t in rows["text"].to_pylist()]
            yield rows, [w for own in texts for w in own], np.array([len(own) for own in texts])


def count_words(texts: DataFrame) -> DataFrame:
    """(key, n): the hash of every word, and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _summed(_word_counts(batches)):
            yield pa.record_batch({"key": keys, "n": n})

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, words, _ in _tokens(batches):
        counted = Counter(words)
        yield _hashes(list(counted)), np.fromiter(counted.values(), np.int64, len(counted))


def number_words(texts: DataFrame, trie: Trie) -> DataFrame:
    """The word ids of all texts (ids, packed), some texts in a row."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _tokens(batches):
            yield pa.record_batch({"ids": [pack(trie.word_ids(words))]})

    return texts.mapInArrow(number, "ids binary")


def count_ngrams(numbered: DataFrame, trie: Trie) -> DataFrame:
    """The next level's n-grams in `numbered`, with their counts, in one partition for each shard.

    A key is the context's place and the word's id. The steps between sorted keys, and the counts,
    travel packed, as one row for each shard that a task has sums for.
    """
    level, end = len(trie.levels), int(trie.word_ids([END])[0])
    firsts = np.array([s.offset + cut for s in trie.levels[-1] for cut in s.cuts])

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for packed in (ids for batch in batches for ids in batch["ids"]):
            ids = unpack(packed)
            starts = np.flatnonzero(np.roll(ids, 1) == end)
            place = ids
            for k in range(1, level):
                place = trie.follow(k, _previous(place, starts), ids)[0]
            contexts = _previous(place, starts)
            yield np.unique((contexts << 32 | ids)[contexts >= 0], return_counts=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _summed(ngrams(batches)):
            own = [(k, cut) for k, cut in enumerate(_cut(keys >> 32, firsts)) if cut.start < cut.stop]
            columns = [[pack(np.diff(keys[cut], prepend=0)) for _, cut in own], [pack(n[cut]) for _, cut in own]]
            yield pa.record_batch([pa.array([k for k, _ in own], pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["shard", "keys", "n"])

    return numbered.mapInArrow(count, "shard int, keys binary, n binary").repartitionById(max(len(firsts), 1), "shard")


def _summed(counts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sums of (keys, counts) by key, sorted, whenever PAIRS have come together."""
    held, size = [], 0
    for keys, n in counts:
        held.append((keys, n))
        size += len(keys)
        if size > PAIRS:
            yield _sum(held)
            held, size = [], 0
    if held:
        yield _sum(held)


def _sum(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, n = (np.concatenate(part) for part in zip(*held))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def write_level(counts: DataFrame, trie: Trie) -> list[Shard]:
    """Write a shard of the next level from each partition of `counts`, and return them all.

    The rows are sorted (key, n) in the first level, else what `count_ngrams` returns.
    """
    level, folder = len(trie.levels), trie.folder

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (rows := [b for b in batches if len(b)]):
            return
        if level:
            keys, n = _sum([(np.cumsum(unpack(k)), unpack(m)) for b in rows for k, m in zip(b["keys"], b["n"])])
        else:
            keys, n = (np.concatenate([b[c].to_numpy() for b in rows]) for c in ("key", "n"))
        # A name of its own: what a lost or repeated task left behind is never read.
        name, first, low_bits = uuid.uuid4().hex, int(keys[0]), 0
        if level:
            first >>= 32
            context = (keys >> 32) - first
            size = int(context[-1]) + 1
            p = (n - DISCOUNT) / np.bincount(context, n)[context]
            starts = EliasFano.encode(np.concatenate([[0], np.cumsum(np.bincount(context, minlength=size))]))
            low_bits = starts.low_bits
            parts = {"words": (keys & WORD_MASK).astype("<u4"), "p": quantise(p)}
            parts |= {"rest": quantise(1 - np.bincount(context, p, size))}
            parts |= {"low": starts.low, "high": starts.high, "before": starts.before}
        else:
            parts = {"hashes": keys, "counts": n}
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        for part, values in parts.items():
            with store.open_output_stream(f"{path}/{name}.{part}") as out:
                out.write(np.ascontiguousarray(values))
        cuts = np.flatnonzero(np.diff((np.cumsum(n) - n) // SHARD_NODES, prepend=-1))
        row = {"name": name, "first": first, "nodes": len(n), "total": int(n.sum()), "low_bits": low_bits, "cuts": cuts.tolist()}
        yield pa.RecordBatch.from_pylist([row])

    written = counts.mapInArrow(write, "name string, first long, nodes long, total long, low_bits long, cuts array<long>")
    return [Shard(**row.asDict()) for row in written.collect()]


def train(docs: DataFrame, folder: str, order: int = ORDER) -> Trie:
    """Count the n-grams of `docs` (text) and write their trie to `folder`, a URI all executors reach."""
    texts, trie = docs.select(utf8("text").alias("text")), Trie(folder)
    words = count_words(texts).checkpoint()
    shards = max(-(-words.count() // SHARD_NODES), 1)
    trie.add_level(write_level(words.repartitionByRange(shards, "key").sortWithinPartitions("key"), trie))
    del words
    free_disk(docs.sparkSession)
    if order > 1 and trie.tokens:
        numbered = number_words(texts, trie).checkpoint()
        for level in range(1, order):
            trie.add_level(write_level(count_ngrams(numbered, trie), trie))
            free_disk(docs.sparkSession)
    return trie


def score(docs: DataFrame, trie: Trie) -> DataFrame:
    """Tokens, known tokens and log10 probabilities (of the base, and of the model) of each text."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, sizes in _tokens(batches):
            starts = np.cumsum(sizes) - sizes
            counts, base, p = trie.token_probabilities(trie.word_ids(words), starts)
            values = ((counts > 0).astype(np.int64), np.log10(base), np.log10(p))
            sums = [np.add.reduceat(v, starts) for v in values]
            yield pa.record_batch([rows["doc_id"], sizes, *sums], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        scores, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document under a model of those not held out."""
    docs, out = documents(spark, root), held_out("doc_id", FOLDS)
    trie = train(docs.where(~out), shared_folder(spark, "ngrams"))
    return score(docs, trie).select(
        "doc_id",
        out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(trie.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
