"""License scans: find license phrases by diagonal voting.

Every run of two consecutive words of a document is joined with the places where it stands in a phrase.  A hit lies
on the diagonal "place in the document minus place in the phrase"; a complete copy of a phrase has all its hits on
one diagonal.  Copies with words put in or left out continue on a neighbouring diagonal, so close diagonals are
merged.  A merged span is then verified by the distinct places of the phrase that it covers, so words that repeat prove
no more than once.

Odd input: null text counts as empty; documents without hits are reported too; rows that repeat both id and text are
scanned together and reported each; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.text import ascii_lower, words_between

#: Phrases that count only where all their words stand consecutively.
EXACT_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Phrases that also count with small changes.
LOOSE_PHRASES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution license": "cc-by",
    "this work is licensed under the gnu general public license version 3": "gpl",
}
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def scan_licenses(docs: DataFrame, exact: dict[str, str] = EXACT_PHRASES, loose: dict[str, str] = LOOSE_PHRASES,
                  max_shift: int = 3, min_share: float = 0.7) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``,
    ``labels``, ``score`` (largest share of a phrase that was found) and ``spans`` (label, first and last word).

    ``max_shift`` is how far apart merged diagonals may lie, ``min_share`` the share of a loose phrase's word pairs
    that a span must hold."""
    spark = docs.sparkSession
    places = []
    for is_exact, phrases in ((True, exact), (False, loose)):
        for phrase, label in phrases.items():
            words = phrase.split()
            if len(words) < 2:
                raise ValueError(f"a phrase needs two words: {phrase!r}")
            places += [(a, b, i, phrase, label, is_exact, len(words) - 1) for i, (a, b) in enumerate(zip(words, words[1:]))]
    phrases = spark.createDataFrame(places, "a string, b string, at int, phrase string, label string, is_exact boolean, pairs int")
    phrases = phrases.withColumn("_hash", F.xxhash64("a", "b"))

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("_text"), words_between(ascii_lower(text), SEPARATORS).alias("_words"))
    rows = rows.select("doc_id", "_text", F.size("_words").cast("long").alias("n_words"),
                       F.posexplode(F.arrays_zip(F.concat(F.array(F.lit("")), "_words").alias("a"), F.col("_words").alias("b"))).alias("_at", "_pair"))
    # pair 0 is ("", first word) and stands for the document itself; pair i starts at word i - 1
    rows = rows.select("doc_id", "_text", "n_words", (F.col("_at") - 1).alias("_at"), F.xxhash64("_pair.a", "_pair.b").alias("_hash"),
                       F.col("_pair.a").alias("_a"), F.col("_pair.b").alias("_b"))
    hits = rows.join(F.broadcast(phrases), "_hash", "left").where(
        (F.col("_at") == -1) | ((F.col("_a") == F.col("a")) & (F.col("_b") == F.col("b"))))

    document = ["doc_id", "_text", "n_words"]
    diagonals = hits.groupBy(*document, "phrase", "label", "is_exact", "pairs", (F.col("_at") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("places"), F.count_if(F.col("_at") == -1).alias("rows"), F.min("_at").alias("first"), (F.max("_at") + 1).alias("last"))

    near = Window.partitionBy("doc_id", "_text", "phrase").orderBy("first", "diagonal")
    new = F.coalesce(F.col("is_exact") | (F.abs(F.col("diagonal") - F.lag("diagonal").over(near)) > max_shift)
                     | (F.col("first") > F.lag("last").over(near) + max_shift), F.lit(True))
    spans = diagonals.withColumn("_new", new.cast("int")).withColumn("_span", F.sum("_new").over(near))
    spans = spans.groupBy(*document, "phrase", "label", "is_exact", "pairs", "_span").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("pairs")).alias("share"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("rows").alias("rows"))

    good = F.col("label").isNotNull() & (F.col("share") >= F.when(F.col("is_exact"), 1.0).otherwise(min_share))
    base = good & F.col("is_exact")

    def labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    found = spans.groupBy(*document).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"), labels(base).alias("base_labels"),
        labels(good).alias("labels"), F.coalesce(F.max(F.when(good, F.col("share"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(good, F.struct("first", "last", "label")))).alias("spans"), F.sum("rows").alias("_rows"))
    return found.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows")))).drop("_text", "_rows", "_row")
