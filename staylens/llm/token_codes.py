"""Token files with random access: directly addressable codes.

Each id is split into 8-bit chunks, lowest first.  Level k holds the k-th chunk of every id that has one, and a bitmap
that says which of these ids go on to level k + 1.  The rank directory counts the set bits before each block of 512,
so the place of an id on the next level takes one count within a block, and any token is read without decoding others.

A file holds consecutive documents, little-endian throughout:
``DAC1``, number of documents, ids and levels (int64 each); the doc_ids and the end of each document in ids (int64
each); then for each level its number of chunks (int64), chunks (uint8), bitmap (uint8, lowest bit first) and rank
directory (int64 per block).  A closing line feed follows, since Spark writes the files as single-line text, which
gives any shared file system and retried tasks the same committed output.

Odd input: null or empty text becomes the end id alone; null doc_ids come first and are stored as the smallest
int64; repeated rows are all written; an empty table gives no files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.tokenizing import crc, encoded_documents
from staylens.session import materialize

MAGIC = b"DAC1"
BLOCK = 512
NO_ID = np.iinfo(np.int64).min


def encode_file(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    """The bytes of a file for documents with their ids."""
    rest = np.concatenate(documents)
    ends = np.cumsum([len(x) for x in documents])
    levels = []
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        levels += [np.int64(len(rest)).tobytes(), (rest & 255).astype(np.uint8).tobytes(), bits.tobytes(), (np.cumsum(counts) - counts).tobytes()]
        rest = rest[more] >> 8
    head = np.array([len(doc_ids), ends[-1], len(levels) // 4], "<i8")
    return b"".join([MAGIC, head.tobytes(), np.array(doc_ids, "<i8").tobytes(), ends.astype("<i8").tobytes(), *levels])


class TokenFile:
    """A token file's bytes (also a memory map): ``tokens[i]`` is one id, ``document(k)`` all ids of a document."""

    def __init__(self, data):
        if bytes(data[:4]) != MAGIC:
            raise ValueError("not a token file")
        n, self.size, levels = (int(x) for x in np.frombuffer(data, "<i8", 3, 4))
        self.doc_ids, self.ends = np.frombuffer(data, "<i8", n, 28), np.frombuffer(data, "<i8", n, 28 + 8 * n)
        at, self.levels = 28 + 16 * n, []
        for _ in range(levels):
            size = int(np.frombuffer(data, "<i8", 1, at)[0])
            chunks = np.frombuffer(data, np.uint8, size, at + 8)
            bits = np.frombuffer(data, np.uint8, -(-size // 8), at := at + 8 + size)
            ranks = np.frombuffer(data, "<i8", -(-size // BLOCK), at := at + len(bits))
            at += 8 * len(ranks)
            self.levels.append((chunks, bits, ranks))

    def __len__(self) -> int:
        return self.size

    def _rank(self, level: int, at: int) -> int:
        """How many ids before place ``at`` of a level go on to the next one."""
        _, bits, ranks = self.levels[level]
        if at == 8 * len(bits) and at % BLOCK == 0:
            return int(ranks[-1]) + int(np.bitwise_count(bits[at // 8 - BLOCK // 8:]).sum()) if at else 0
        first = at // BLOCK * BLOCK
        inside = np.unpackbits(bits[first // 8: -(-at // 8)], count=at - first, bitorder="little") if at > first else np.zeros(0)
        return int(ranks[at // BLOCK]) + int(inside.sum())

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = shift = level = 0
        while True:
            chunks, bits, _ = self.levels[level]
            value |= int(chunks[at]) << shift
            if not bits[at >> 3] >> (at & 7) & 1:
                return value
            at, level, shift = self._rank(level, at), level + 1, shift + 8

    def slice(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``."""
        value, places, shift = np.zeros(end - start, np.uint32), np.arange(end - start), 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value[places] |= chunks[start:end].astype(np.uint32) << np.uint32(shift)
            more = np.unpackbits(bits[start // 8: -(-end // 8)], bitorder="little")[start % 8: start % 8 + end - start].astype(bool)
            if not more.any():
                break
            places, shift = places[more], shift + 8
            start = self._rank(level, start)
            end = start + len(places)
        return value

    def document(self, k: int) -> np.ndarray:
        return self.slice(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, ids_per_file: int = 8_000_000) -> None:
    """Encode whole texts with the ``tokenizer`` file and write token files in ascending order of ``doc_id``."""

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, documents, size = [], [], 0
        for rows, ids in encoded_documents(batches, tokenizer, end):
            doc_ids += rows["doc_id"].fill_null(NO_ID).to_pylist()
            documents += ids
            size += sum(map(len, ids))
            if size >= ids_per_file:
                yield pa.record_batch({"file": [encode_file(doc_ids, documents)]})
                doc_ids, documents, size = [], [], 0
        if documents:
            yield pa.record_batch({"file": [encode_file(doc_ids, documents)]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    lines = ordered.mapInArrow(files, "file binary").select(F.col("file").cast("string").alias("value"))
    lines.write.option("maxRecordsPerFile", 1).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and the ``file`` that holds it."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                content = content.as_buffer()
                if content is None or not content.size:
                    continue
                tokens = TokenFile(content)
                starts = np.append(0, tokens.ends[:-1])
                ids = tokens.slice(0, len(tokens))
                yield pa.record_batch({
                    "doc_id": pa.array(tokens.doc_ids, mask=tokens.doc_ids == NO_ID), "inside": starts, "n_tokens": tokens.ends - starts,
                    "ids_crc32": pa.array([crc(ids[a:b]) for a, b in zip(starts, tokens.ends)], pa.int64()), "file": [name] * len(starts)})

    found = spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        documents, "doc_id long, inside long, n_tokens long, ids_crc32 long, file string")
    found = materialize(found, "token-documents")
    files = found.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("size"))
    order = Window.orderBy(F.asc_nulls_first("first"), F.asc_nulls_first("last"), "file")  # one small row for each file
    files = files.select("file", (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("before"))
    return found.join(files, "file").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", "file")
