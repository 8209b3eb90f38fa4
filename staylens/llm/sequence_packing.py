"""Best-fit packing of token sequences, with a certificate for each cell of documents.

Documents are cut into pieces of at most ``capacity`` tokens and dealt over cells.  In each cell, best-fit decreasing
packs the pieces, and dual feasible functions give a lower bound on the sequences that any packing needs.  A cell that
meets its bound is done.  The others keep their well-filled sequences, exchange the remaining pieces among fewer
cells, and pack again.

Odd input: null or empty text is one piece with the end id; a very long text fills sequences of its own; rows that
repeat an id are packed as documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tokenizing import crc, encoded_documents
from staylens.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, end: int, capacity: int) -> DataFrame:
    """The pieces of all documents: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, documents in encoded_documents(batches, tokenizer, end):
            found = [(doc_id, at // capacity, at, len(ids[at: at + capacity]), crc(ids[at: at + capacity]))
                     for doc_id, ids in zip(rows["doc_id"].to_pylist(), documents) for at in range(0, len(ids), capacity)]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its bin and its offset there, and for each bin its free space."""
    bins, offsets, free = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_spaces = 0  # bit s is set if a bin with s free tokens exists
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = open_spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                open_spaces &= ~(1 << space)
        else:
            b, space = len(free), capacity
            free.append(capacity)
        bins[i], offsets[i], free[b] = b, capacity - space, space - length
        by_space[space - length].append(b)
        open_spaces |= 1 << (space - length)
    return bins, offsets, np.array(free, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that any packing needs: the best bound from the dual feasible functions that, for a threshold t up to half
    the capacity, count pieces over ``capacity - t`` as full, drop those under t, and take the others as they are."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * np.arange(capacity + 1)))
    t = np.arange(capacity // 2 + 1)
    total = (number[-1] - number[capacity - t + 1]) * capacity + tokens[capacity - t + 1] - tokens[t]
    return int(-(-total.max() // capacity))


def _cell_packer(round_: int, last: bool, capacity: int, good_fill: float):
    """Packs one cell's pieces, and marks those whose sequence stays as it is."""

    def fill(cell: pa.Table) -> pa.Table:
        lengths = cell["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        stays = (free[bins] <= (1 - good_fill) * capacity) | last | (len(free) == lower_bound(lengths, capacity))
        number = (round_ << 58) | (cell["_cell"][0].as_py() << 24)
        cell = cell.drop_columns("_cell").append_column("sequence_id", pa.array(number + bins))
        return cell.append_column("offset", pa.array(offsets)).append_column("_stays", pa.array(stays))

    return fill


def pack(pieces: DataFrame, capacity: int, pieces_per_cell: int = 50_000, rounds: int = 3, good_fill: float = 0.98) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``.  Sequences filled to ``good_fill`` stay in any round."""
    waiting, packed = materialize(pieces, "pieces"), []
    for round_ in range(rounds):
        cells = max(1, -(-waiting.count() // pieces_per_cell))
        cell = F.pmod(F.xxhash64("doc_id", "piece", "start", F.lit(round_)), F.lit(cells))
        fill = _cell_packer(round_, round_ == rounds - 1, capacity, good_fill)
        filled = waiting.withColumn("_cell", cell).groupBy("_cell").applyInArrow(
            fill, f"{PIECES}, sequence_id long, offset long, _stays boolean")
        filled = materialize(filled, "packed")
        packed.append(filled.where("_stays").drop("_stays"))
        waiting = filled.where("not _stays").select(*pieces.columns)
        if waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, packed)


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 0, capacity: int = 2048) -> DataFrame:
    """Encode whole texts and pack them: one row for each piece, with its sequence and its place there."""
    return pack(cut_documents(docs, tokenizer, end, capacity), capacity)
