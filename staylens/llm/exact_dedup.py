"""Exact deduplication: group texts by a 128-bit content hash and tell colliding texts apart by their bytes.

Texts are equal when they are identical after lower-casing A-Z.  Of equal texts the one with the smallest stable id
stays.  Grouping by hash and text compares whole texts, but combines copies before the shuffle, so even a text that
fills a third of the table leaves one row per task.

Odd input: null text equals empty text; a row without an id loses to rows that have one; rows that repeat an id and
a text share one verdict in the report, but only one of them stays in the filtered table; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.skew import join_groups
from staylens.llm.text import ascii_lower
from staylens.session import materialize


def md5_digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, keep_last: bool = False, digest: Callable[[Column], Column] = md5_digest) -> DataFrame:
    """One row for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    The stable id is ``doc_id``, or its reverse order with ``keep_last``.  ``digest`` maps a normalised text to its
    hash; it decides the cost, never the result.
    """
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    rows = docs.select("doc_id", text.alias("_text"))
    rows = rows.select("doc_id", "_text", digest(F.col("_text")).alias("_digest"))
    best = F.max("doc_id") if keep_last else F.min("doc_id")
    texts = rows.groupBy("_digest", "_text").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    texts = materialize(texts.select("_digest", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"), "texts")

    shared = texts.groupBy("_digest").agg(F.count("*").alias("_n")).where("_n > 1").select("_digest")
    members = rows.select("doc_id", "_digest")
    if shared.isEmpty():  # one text for each digest, so the digest finds a document's group
        found = join_groups(members, texts, "_digest", "group_size")
    else:  # the SHA-256 of the text tells groups with one digest apart
        members = rows.select("doc_id", F.sha2("_text", 256).alias("text_sha256"))
        found = join_groups(members, texts.drop("_digest"), "text_sha256", "group_size")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def first_rows(docs: DataFrame, key: Column, keep_last: bool = False) -> DataFrame:
    """One whole row of ``docs`` as ``_row`` for each value of ``key``: that with the smallest ``doc_id``, or the largest
    with ``keep_last``.  Ids needn't be unique or present.  Rows are combined before the shuffle."""
    rows = docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    best, last = (F.max_by, F.col("_row.doc_id").isNotNull()) if keep_last else (F.min_by, F.col("_row.doc_id").isNull())
    return rows.groupBy("key").agg(best("_row", F.struct(last, "_row.doc_id", F.xxhash64("_row.text"))).alias("_row"))


def drop_copies(docs: DataFrame, keep_last: bool = False) -> DataFrame:
    """One document of each text, with its own columns."""
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    return first_rows(docs, F.unhex(F.sha2(text, 256)), keep_last).select("_row.*")
