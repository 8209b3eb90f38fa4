"""Conversations of any length: their turns in order, cut into blocks, and digests of their text.

A table may hold one conversation with a large part of all turns.  Turns are therefore numbered across the whole table,
and whatever has to see turns side by side gets a block of them at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.numbering import dense_number

#: Turns of a conversation in one block, at most.
BLOCK = 256


def in_order(turns: DataFrame, tie: str) -> DataFrame:
    """``turns`` with ``place``, which counts all turns by conversation and ``turn`` (null first), and ``block``.

    Rows that repeat a turn follow each other by role and by column ``tie``, which tells different contents apart."""
    placed = dense_number(turns, ["conv_id", "turn", "role", tie], "place")
    return placed.withColumn("block", F.floor(F.col("place") / BLOCK))


def digests(pieces: DataFrame, order: list[str], columns: list[str], between: str = "") -> DataFrame:
    """For each ``conv_id`` the SHA-256 (``<column>_sha256``) and length in code points (``<column>_chars``) of each
    column's non-null pieces, joined in ``order`` by ``between``.

    A digest can only be taken from the first piece to the last, so a task passes over a conversation's sorted pieces and
    holds one batch of them at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def result(ids: list, states: list) -> pa.RecordBatch:
            columns_of = {"conv_id": pa.array(ids, pa.int64())}
            for i, name in enumerate(columns):
                columns_of[f"{name}_sha256"] = pa.array([s[i][0].hexdigest() for s in states], pa.string())
                columns_of[f"{name}_chars"] = pa.array([s[i][1] for s in states], pa.int64())
            return pa.record_batch(columns_of)

        for batch in batches:
            ids, states = [], []
            for conv, *texts in zip(*(batch[c].to_pylist() for c in ("conv_id", *columns))):
                if state is None or conv != current:
                    if state is not None:
                        ids.append(current)
                        states.append(state)
                    current, state = conv, [[hashlib.sha256(), None] for _ in columns]
                for held, text in zip(state, texts):
                    if text is not None:
                        text = text if held[1] is None else between + text
                        held[0].update(text.encode())
                        held[1] = (held[1] or 0) + len(text)
            yield result(ids, states)
        if state is not None:
            yield result([current], [state])

    schema = "conv_id long, " + ", ".join(f"{c}_sha256 string, {c}_chars long" for c in columns)
    rows = pieces.select(F.col("conv_id").cast("long"), *order, *columns).repartition("conv_id").sortWithinPartitions("conv_id", *order)
    found = rows.select("conv_id", *columns).mapInArrow(run, schema)
    return found.fillna(0, [f"{c}_chars" for c in columns])
