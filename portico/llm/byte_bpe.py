"""Byte-level BPE with sentencepiece, from a vocabulary of byte strings and ranks.

The sentencepiece model is written straight from the rank file: each byte becomes one
printable character, each token a piece whose score is its negative rank, so that the
best-scored merge is the lowest-ranked one, and normalisation is off. A text is split by
the vocabulary's pattern and every match encoded on its own; a match that is a token as a
whole is that token. Decoding looks each id's bytes up and joins them.

Null and empty texts give no ids. Rows come back one for one, repeated rows and ids included.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from portico.llm.common import documents
from portico.llm.pretokens import TEXTS, ChunkEncoder, Spelling, pack

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Chunks that a worker remembers. Most of those beyond are rare and cheaper to encode again than to keep.
REMEMBERED = 100_000
#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is written as the character 0x100 + b: printable, one code point, never white space.
_AS_TEXT = {b: chr(0x100 + b) for b in range(256)}


def _as_text(token: bytes) -> str:
    return token.decode("latin-1").translate(_AS_TEXT)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece i is tokens[i]; an unused unknown piece follows.

    Field numbers are those of the public model format: pieces (text, score, type), trainer
    settings (type BPE, vocabulary size, special ids) and normaliser settings (all off).
    """
    pieces = b"".join(
        _message(1, _message(1, _as_text(t).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, t in enumerate(tokens)
    )
    unknown = _message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, 2))
    absent = (1 << 64) - 1
    trainer = _number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens))
    trainer += _number(41, absent) + _number(42, absent) + _number(43, absent)
    normaliser = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return pieces + unknown + _message(2, trainer) + _message(3, normaliser)


class ByteBPE:
    """Encoder and decoder for a rank file (a base64 token and its rank per line).

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line]
        by_rank = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
        if [rank for rank, _ in by_rank] != list(range(len(by_rank))):
            raise ValueError("ranks must count up from 0 without gaps")
        self.decode = Spelling([token for _, token in by_rank])
        self.whole = {token: np.uint32(rank).tobytes() for rank, token in by_rank}
        self.model = sentencepiece.SentencePieceProcessor(
            model_proto=sentencepiece_model([token for _, token in by_rank])
        )
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.encode = ChunkEncoder(self._encode_chunks, remembered=REMEMBERED)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # A word of letters, with or without a space before it, is one match of the pattern.
        pieces = [
            [chunk.encode()] if chunk[chunk[:1] == " " :].isalpha() else [p.encode() for p in self.split(chunk)]
            for chunk in chunks
        ]
        rare = list({p for own in pieces for p in own if p not in self.whole})
        merged = pack(self.model.encode(list(map(_as_text, rare)), num_threads=1), "<u4")
        ids = dict(zip(rare, merged))
        return [b"".join([self.whole.get(p) or ids[p] for p in own]) for own in pieces]


@functools.lru_cache(maxsize=2)
def _worker_bpe(ranks: bytes) -> ByteBPE:
    return ByteBPE(ranks)


def encode_documents(docs: DataFrame, ranks_path: str, *carried: str) -> DataFrame:
    """doc_id, carried columns, ids (packed) and decoded (the bytes that the ids stand for).

    The rank file is read here and sent to the executors, which need not have it.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    names = list(dict.fromkeys(["doc_id", *carried]))
    kept = docs.select(*names)

    # A few texts at a time, so that neither side holds the results of a whole batch.
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _worker_bpe(ranks.value)
        for some in (whole.slice(k, TEXTS) for whole in batches for k in range(0, len(whole), TEXTS)):
            ids = bpe.encode([text or "" for text in some["text"].to_pylist()])
            columns = [*map(some.column, names), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "ids", "decoded"])
            del some, ids, columns
            # Else Arrow keeps the room of earlier batches beside that of the next.
            pa.default_memory_pool().release_unused()

    schema = StructType([*kept.schema.fields, StructField("ids", BinaryType()), StructField("decoded", BinaryType())])
    return docs.select(*dict.fromkeys([*names, "text"])).mapInArrow(code, schema)


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of what they decode to."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    coded = encode_documents(documents(spark, root), os.path.join(folder, RANKS_FILE))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
