"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

Merging always joins the best-scored pair of neighbours first. Its result can be found without
merging the text: it is the only sequence of pieces in which every two neighbours, merged anew
on their own, stay as they are. So the longest piece at a position is tried first, found with
an Aho-Corasick automaton; if it doesn't agree with its neighbour, the next shorter one is; and
if none does, the position has failed and the piece before it is shortened. A position is only
ever reached by one sequence of agreeing pieces, so a bit for each failed one is enough to visit
none twice. Whether two pieces agree is remembered.

That holds for pieces which score strictly below their parts. Runs of spaces don't (their pieces
share one score); units of text that may hold such pieces are merged step by step instead.

A text is cut where no piece of the vocabulary could span both sides, and each distinct unit is
encoded once. The model must be of type BPE, keep texts as they are but for spaces, and put one
space before them; others are refused. Characters without a piece become the pieces of their
bytes. Null and empty texts have no ids. Rows come back one for one, repeated ones included.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.common import documents
from portico.llm.pretokens import ChunkEncoder, Memory, Spelling, in_slices

MODEL_FILE = "piece_bpe_32k.model"
#: How pieces write a space.
SPACE = "▁"
#: Pairs of pieces whose agreement a worker remembers.
REMEMBERED_PAIRS = 2_000_000

#: Letters, and other characters, each with the spaces before them.
_UNITS = regex.compile(rf"{SPACE}*\p{{L}}+|{SPACE}*[^\p{{L}}{SPACE}]+|{SPACE}+").findall
_RUNS = re.compile(" +[^ ]*").findall
_PROBE = "  Some  words,\tin▁many ways:\n½ 中 <s> "


def cut_before_spaces(text: str) -> list[str] | None:
    """Chunks of a text that starts with a space, each with all but the first of its leading spaces.

    None for a text to be cut at every space.
    """
    return ["", *(chunk[1:] for chunk in _RUNS(text))] if "  " in text else None


def _automaton(pieces: Iterable[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for piece in pieces:
        found.add_word(piece, piece)
    found.make_automaton()
    return found


class PieceBPE:
    """Encoder and decoder for a serialised SentencePiece model.

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbered = [(i, library.id_to_piece(i)) for i in range(library.vocab_size())]
        special = (library.is_control, library.is_unknown, library.is_unused, library.is_byte)
        self.ids = {piece: i for i, piece in numbered if not any(kind(i) for kind in special)}
        self.costs = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(piece[1:-1], 16): i for i, piece in numbered if library.is_byte(i)}
        spelled = {i: bytes([b]) for b, i in self.bytes.items()}
        spelled |= {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.spell = Spelling([spelled.get(i, b"") for i, _ in numbered])
        # Units must hold every piece whole, and a space may only start them.
        self.cuts = all(_UNITS(piece) == [piece] for piece in self.ids)
        self.characters = set().union(*self.ids)
        self.packed = {c: self._as_bytes(c) for c in self.characters}
        self.packed |= {piece: np.uint32(i).tobytes() for piece, i in self.ids.items()}
        self.unknown = regex.compile(f"[^{''.join(map(regex.escape, sorted(self.characters)))}]")
        self.finder = _automaton(self.packed)
        #: The longest piece that a piece starts with, itself aside.
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in self.packed), "") for p in self.packed}
        self.finder_stepwise = _automaton(piece for piece in self.ids if not self._falls(piece))
        self.agreeing: set[tuple[str, str]] = set()
        self.apart: set[tuple[str, str]] = set()
        self.units = Memory(lambda units: map(self._encode_unit, units))
        self.chunks = ChunkEncoder(self._encode_chunks, cut=cut_before_spaces if self.cuts else lambda text: [text])
        if self.encode([_PROBE])[0] != np.array(library.encode(_PROBE), "<u4").tobytes():
            raise ValueError("the model is not of type BPE or changes texts before encoding them")

    def _merges(self, text: str) -> Iterator[tuple[int, str]]:
        """What merging joins, in order: the place of the left part, and the joined piece."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        costs = self.costs
        queue = [(costs[a + b], k, a + b) for k, (a, b) in enumerate(zip(text, text[1:])) if a + b in costs]
        heapify(queue)
        while queue:
            _, left, joined = heappop(queue)
            right = after[left]
            if not parts[left] or right == len(parts) or parts[left] + parts[right] != joined:
                continue  # one of its parts has been joined to something else
            yield left, joined
            parts[left], parts[right], after[left] = joined, "", after[right]
            if after[left] < len(parts):
                before[after[left]] = left
                if (wider := joined + parts[after[left]]) in costs:
                    heappush(queue, (costs[wider], left, wider))
            if before[left] >= 0 and (wider := parts[before[left]] + joined) in costs:
                heappush(queue, (costs[wider], before[left], wider))

    def merge(self, text: str) -> list[str]:
        """The pieces of a text, by merging step by step."""
        found = dict(enumerate(text))
        for left, joined in self._merges(text):
            for k in range(left, left + len(joined)):
                found.pop(k, None)
            found[left] = joined
        return [found[k] for k in sorted(found)]

    def _falls(self, piece: str) -> bool:
        """Whether merging gives the piece back, each join scoring strictly below those before."""
        costs = [self.costs[joined] for _, joined in self._merges(piece)]
        return all(a < b for a, b in zip(costs, costs[1:])) and self.merge(piece) == [piece]

    def _agree(self, *pair: str) -> bool:
        """Whether merging two pieces gives them back."""
        if pair not in self.agreeing and pair not in self.apart:
            if len(self.agreeing) + len(self.apart) >= REMEMBERED_PAIRS:
                self.agreeing.clear()
                self.apart.clear()
            (self.agreeing if self.merge("".join(pair)) == [*pair] else self.apart).add(pair)
        return pair in self.agreeing

    def pieces(self, unit: str) -> list[str]:
        """The pieces of a text in which every character belongs to some piece."""
        if next(self.finder_stepwise.iter(unit), None):
            return self.merge(unit)
        longest = [piece for _, piece in self.finder.iter_long(unit)]
        # Often the longest pieces agree at once.
        if self.agreeing.issuperset(zip(longest, longest[1:])):
            return longest
        found, position, last, agreeing = [], 0, "", self.agreeing
        failed = bytearray(len(unit) // 8 + 1)
        piece = longest[0]
        while True:
            while piece:
                then = position + len(piece)
                if not failed[then >> 3] >> (then & 7) & 1 and (
                    not last or (last, piece) in agreeing or self._agree(last, piece)
                ):
                    break
                piece = self.shorter[piece]
            if piece:
                found.append(piece)
                if then == len(unit):
                    return found
                position, last = then, piece
                piece = next(self.finder.iter_long(unit, position))[1]
            else:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(last)
                piece = self.shorter[found.pop()]
                last = found[-1] if found else ""

    def _encode_unit(self, unit: str) -> bytes:
        if self.characters.issuperset(unit):
            return b"".join(map(self.packed.__getitem__, self.pieces(unit)))
        known = map(self._encode_unit, self.unknown.split(unit))
        return b"".join(map(b"".join, zip(known, [*map(self._as_bytes, self.unknown.findall(unit)), b""])))

    def _as_bytes(self, character: str) -> bytes:
        return np.array([self.bytes[b] for b in character.encode()], "<u4").tobytes()

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of several chunks, each distinct unit of which is encoded once."""
        units = [_UNITS(c.replace(" ", SPACE)) if self.cuts else [c.replace(" ", SPACE)] for c in chunks]
        known = self.units.learn(set().union(*units))
        return [b"".join(map(known, own)) for own in units]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return self.chunks([" " + text.replace(SPACE, " ") if text else "" for text in texts])

    def decode(self, packed: bytes) -> bytes:
        """The text of packed ids, in UTF-8, without the space that encoding put before it."""
        return self.spell(packed).removeprefix(b" ")


@functools.lru_cache(maxsize=2)
def _worker_bpe(model: bytes) -> PieceBPE:
    return PieceBPE(model)


@functools.lru_cache(maxsize=2)
def _numerals(size: int) -> Spelling:
    return Spelling([b"%d," % i for i in range(size)])


def encode_documents(docs: DataFrame, model_path: str, *carried: str) -> DataFrame:
    """doc_id, carried columns, ids (packed), decoded (the text of the ids, in UTF-8) and listed (the ids as decimal text).

    The model is read here and sent to the executors, which need not have it.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("ids binary, decoded binary, listed binary")
    def code(texts: pa.Array) -> pa.Array:
        bpe = _worker_bpe(model.value)
        ids, listed = in_slices(texts, bpe.encode), _numerals(len(bpe.spell.sizes))
        decoded = pa.array((bpe.decode(own.as_py()) for own in ids), pa.binary())
        numbers = pa.array((listed(own.as_py())[:-1] for own in ids), pa.binary())
        return pa.StructArray.from_arrays([ids, decoded, numbers], ["ids", "decoded", "listed"])

    coded = docs.select("doc_id", *carried, code(F.coalesce("text", F.lit(""))).alias("coded"))
    return coded.select("doc_id", *carried, "coded.*")


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of what they decode to."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    coded = encode_documents(documents(spark, root), os.path.join(folder, MODEL_FILE))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("listed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
