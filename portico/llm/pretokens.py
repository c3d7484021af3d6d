"""Encoding the distinct words of many texts instead of every occurrence.

The split patterns and vocabularies of the tokenizers here never join what stands on both
sides of certain spaces. A text can therefore be cut there, each distinct chunk encoded once,
and the ids strung together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks that a worker remembers from lately read texts, and as many from before those.
REMEMBERED = 450_000
#: Texts split up at a time, which bounds memory.
TEXTS = 1000
#: Ids spelled at a time, which bounds memory.
SPELLED = 1 << 17

_CUT = re.compile(r" (?=\S)")
_OTHER = re.compile(r" (?=\s|\Z)")


def cut_before_words(text: str) -> list[str] | None:
    """What precedes the first cut, then each chunk without the space that it starts with.

    Byte-level split patterns start a new piece at a space that a non-space follows, and look
    neither back nor ahead across that point. Other spaces stay in their chunk. None for a text
    to be cut at every space.
    """
    return _CUT.split(text) if _OTHER.search(text) else None


def pack(ids: list[list[int]], kind: np.dtype) -> list[bytes]:
    """Each list's ids as bytes."""
    ends = (np.cumsum(list(map(len, ids)), dtype=np.int64) * np.dtype(kind).itemsize).tolist()
    packed = np.fromiter(chain.from_iterable(ids), kind).tobytes()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


def in_slices(texts: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> pa.Array:
    """What `encode` gives for the texts, of which only a few are Python objects at a time."""
    parts = [pa.array(encode(texts.slice(k, TEXTS).to_pylist()), pa.binary()) for k in range(0, len(texts), TEXTS)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


class Memory:
    """What a function gave for strings used lately. When full, those unused for the longest time go."""

    def __init__(self, function: Callable[[list[str]], Iterable[bytes]], remembered: int = REMEMBERED):
        """`function` gives the values of several strings."""
        self.function, self.remembered = function, remembered
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def learn(self, wanted: set[str]) -> Callable[[str], bytes]:
        """A function that gives the value of each of the `wanted` strings."""
        if len(self.known) > self.remembered:
            self.before, self.known = self.known, {}
        new = wanted.difference(self.known)
        if self.before:
            again = new.intersection(self.before)
            self.known.update(zip(again, map(self.before.__getitem__, again)))
            new -= again
        strings = list(new)
        self.known.update(zip(strings, self.function(strings)))
        return self.known.__getitem__


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of `flat` with these starts and sizes, strung together."""
    ends = np.cumsum(sizes)
    places = np.repeat(starts - ends + sizes, sizes)
    places += np.arange(len(places))
    return flat[places]


class ChunkEncoder:
    """Encodes texts to packed ids, remembering the packed ids of frequent chunks.

    Texts are cut at single spaces by Arrow, and the few that need another cut one by one.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        kind: str | np.dtype = "<u4",
        cut: Callable[[str], list[str] | None] = cut_before_words,
        encode_cut: Callable[[list[str]], Iterable[bytes]] | None = None,
        remembered: int = REMEMBERED,
    ):
        """`encode` gives the packed ids, of type `kind`, of each of several strings.

        `encode_cut` does so for strings that each start with the space of a cut.
        """
        self.encode, self.kind, self.cut = encode, np.dtype(kind), cut
        encode_cut = encode_cut or encode
        self.chunks = Memory(lambda chunks: encode_cut([" " + chunk for chunk in chunks]), remembered)

    def __call__(self, texts: list[str]) -> list[bytes]:
        found: list[bytes] = []
        for k in range(0, len(texts), TEXTS):
            found += self._encode_some(texts[k : k + TEXTS])
        return found

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        cuts = list(map(self.cut, texts))
        found = iter(self._encode_plain([text for text, own in zip(texts, cuts) if own is None]))
        known = self.chunks.learn({chunk for own in cuts if own for chunk in own[1:]})
        return [
            next(found) if own is None else b"".join([*self.encode(own[:1]), *map(known, own[1:])]) for own in cuts
        ]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        distinct, firsts = words.dictionary.to_numpy(zero_copy_only=False).tolist(), np.asarray(split.offsets)
        known = self.chunks.learn(set(distinct))
        # What precedes the first space has none before it, so it has an entry of its own.
        heads = self.encode([distinct[k] for k in np.asarray(words.indices)[firsts[:-1]].tolist()])
        packed = [*map(known, distinct), *heads]
        picks = np.asarray(words.indices).astype(np.int64)
        picks[firsts[:-1]] = len(distinct) + np.arange(len(texts))
        sizes = np.array(list(map(len, packed)), np.int64) // self.kind.itemsize
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(packed), self.kind)
        found = []
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            own = picks[a:b]
            found.append(gather(flat, starts[own], sizes[own]).tobytes())
        return found


class Spelling:
    """Strings looked up by id and strung together, from one flat table."""

    def __init__(self, strings: list[bytes]):
        self.flat = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.array(list(map(len, strings)), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __call__(self, packed: bytes) -> bytes:
        """The strings of packed 32-bit ids."""
        ids = np.frombuffer(packed, "<u4")
        parts = (ids[k : k + SPELLED] for k in range(0, len(ids), SPELLED))
        return b"".join(gather(self.flat, self.starts[own], self.sizes[own]).tobytes() for own in parts)
