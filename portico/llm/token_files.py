"""Token ids as Arrow files of equal-length sequences with masks.

Documents are encoded in ascending doc_id order and their ids, each document ended by an
end id, written back to back into sequences of one length. A file holds record batches of
fixed-size lists, so sequence i of a mapped file is a slice at a known place and needs no
copy. The mask is 0 where the last sequence of a file is padded. Beside each file of
sequences lies one with its documents: doc_id, first position and number of ids.

The order is cut into ranges of rows, each written by one task under a name of its own and
moved into place when complete; a repeated task writes the same bytes. Rows that share an id
are ordered by their text's hash, rows without an id come first, and null texts count as
empty, so they hold the end id alone.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portico.llm.common import documents, shared_folder
from portico.llm.pretokens import TEXTS, ChunkEncoder, pack

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_LENGTH = 2048
#: Words encoded as one string.
STRUNG = 64
#: Sequences in a record batch.
BATCH_SEQUENCES = 256

_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


@functools.lru_cache(maxsize=2)
def _encoder(definition: bytes) -> tuple[ChunkEncoder, np.dtype]:
    """Text to packed ids of the smallest unsigned type that holds the vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(chunks: list[str]) -> list[bytes]:
        return pack([coded.ids for coded in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)], kind)

    # Of a byte-level token, each character stands for one byte of text.
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        sizes[number] = len(token)

    def encode_cut(chunks: list[str]) -> list[bytes]:
        # Chunks keep their ids when strung together, and the ids' sizes tell where each one ends.
        strung = ["".join(chunks[k : k + STRUNG]) for k in range(0, len(chunks), STRUNG)]
        packed = b"".join(encode(strung))
        ends = np.cumsum([len(chunk) if chunk.isascii() else len(chunk.encode()) for chunk in chunks], dtype=np.int64)
        reached = np.cumsum(sizes[np.frombuffer(packed, kind)])
        last = np.searchsorted(reached, ends)
        if not len(last) or last[-1] >= len(reached) or not np.array_equal(reached[last], ends):
            return encode(chunks)  # The tokenizer changes the text, so its tokens have other sizes.
        places = ((last + 1) * kind.itemsize).tolist()
        return [packed[a:b] for a, b in zip([0, *places], places)]

    return ChunkEncoder(encode, kind, encode_cut=encode_cut), kind


class SequenceWriter:
    """Writes a stream of ids to one file of equal-length sequences."""

    def __init__(self, sink, kind: np.dtype, length: int):
        self.length, self.kind, self.rest = length, kind, np.empty(0, kind)
        ids = pa.list_(pa.from_numpy_dtype(kind), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def _put(self, ids: np.ndarray, n_real: int) -> None:
        mask = np.arange(len(ids)) < n_real
        columns = [pa.array(ids), pa.array(mask)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def write(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids])
        full, size = len(ids) // self.length * self.length, BATCH_SEQUENCES * self.length
        if full >= size:
            for k in range(0, full - size + 1, size):
                self._put(ids[k : k + size], size)
            ids = ids[full // size * size :]
        self.rest = ids

    def close(self) -> None:
        if n := len(self.rest):
            self._put(np.pad(self.rest, (0, -n % self.length)), n)
        self.file.close()


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    *,
    end_id: int = END_ID,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode `docs` (doc_id, text) into files in `folder`, a URI that all executors reach.

    Returns one row per file: part (files in doc_id order), name and n_tokens.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = _encoder(definition.value)
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        end, position, part, name = np.array([end_id], kind).tobytes(), 0, None, uuid.uuid4().hex
        for batch in (whole.slice(k, TEXTS) for whole in batches for k in range(0, len(whole), TEXTS)):
            if part is None:
                part = batch["part"][0].as_py()
                sinks = [store.open_output_stream(f"{path}/.{name}.{kind_}") for kind_ in ("ids", "docs")]
                sequences = SequenceWriter(sinks[0], kind, sequence_length)
                index = pa.ipc.new_file(sinks[1], _INDEX)
            coded = encode(batch["text"].to_pylist())
            sizes = np.array([len(c) // kind.itemsize + 1 for c in coded], dtype=np.int64)
            starts = position + np.cumsum(sizes) - sizes
            sequences.write(np.frombuffer(end.join([*coded, b""]), dtype=kind))
            index.write_batch(pa.record_batch([batch["doc_id"].cast(pa.int64()), starts, sizes], schema=_INDEX))
            position += int(sizes.sum())
        if part is not None:
            sequences.close()
            index.close()
            for sink, kind_ in zip(sinks, ("ids", "docs")):
                sink.close()
                store.move(f"{path}/.{name}.{kind_}", f"{path}/{part:06d}.{kind_}.arrow")
            yield pa.record_batch({"part": [part], "name": [f"{part:06d}"], "n_tokens": [position]})

    keys = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = ordered.select("doc_id", "text", F.spark_partition_id().alias("part"))
    return ordered.mapInArrow(write, "part long, name string, n_tokens long").checkpoint()


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """The documents in token files: doc_id, start, n_tokens and ids (packed, 32 bits each).

    `start` counts the ids of all documents before, over all files. `files` is what
    `write_token_files` returned; it has one row per file, so its running total is small.
    """
    before, total = {}, 0
    for row in files.orderBy("part").collect():
        before[row["name"]] = total
        total += row["n_tokens"]
    spark = files.sparkSession
    names = spark.createDataFrame(list(before.items()), "name string, before long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, offset in zip(batch["name"].to_pylist(), batch["before"].to_pylist()):
                yield from _documents_of(store, f"{path}/{name}", offset)

    return names.repartition(max(len(before), 1), "name").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _documents_of(store: fs.FileSystem, name: str, offset: int) -> Iterator[pa.RecordBatch]:
    local = isinstance(store, fs.LocalFileSystem)
    with (pa.memory_map(f"{name}.ids.arrow") if local else store.open_input_file(f"{name}.ids.arrow")) as source:
        sequences, k, done, held = pa.ipc.open_file(source), 0, 0, np.empty(0, "<u2")
        with store.open_input_file(f"{name}.docs.arrow") as listed:
            index = pa.ipc.open_file(listed)
            for b in range(index.num_record_batches):
                docs, ids = index.get_batch(b), []
                for start, size in zip(docs["start"].to_pylist(), docs["n_tokens"].to_pylist()):
                    parts = []
                    while done + len(held) < start + size:
                        parts.append(held[max(start - done, 0) :])
                        done += len(held)
                        batch = sequences.get_batch(k)
                        held = batch["ids"].flatten().to_numpy()
                        k += 1
                    parts.append(held[max(start - done, 0) : start + size - done])
                    ids.append(np.concatenate(parts).astype("<u4").tobytes())
                starts = np.asarray(docs["start"]) + offset
                yield pa.record_batch(
                    {"doc_id": docs["doc_id"], "start": starts, "n_tokens": docs["n_tokens"], "ids": pa.array(ids, pa.binary())}
                )


def document_positions(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids to token files and read back where they lie."""
    folder = shared_folder(spark, "tokens")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    found = read_documents(write_token_files(documents(spark, root), path, folder), folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
