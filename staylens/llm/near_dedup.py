"""Near-duplicate groups by improved consistent weighted sampling.

A text's five-word shingles weigh how often they occur in it, times their inverse document frequency.  Consistent
weighted sampling draws 64 shingles from each text so that two texts draw the same one with the probability of their
weighted Jaccard similarity.  Texts that agree on four draws in a row of a band meet in a bucket.  There they are
compared with the bucket's leaders only, and links are verified by the exact similarity.  More leaders follow where a
bucket still holds texts of several groups.  Texts of large buckets that are still apart after that meet a second time,
by the rarest shingles that they share; no link of 0.8 or more between them can escape that.

Copies of a text count as one from the start, so they cost no comparisons.

Odd input: null text counts as empty; texts of fewer than five words have one shingle of all their words; texts
without words form one group of copies each (by their exact text); rows that repeat an id keep a row each; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.class_model import split_words
from staylens.llm.exact_dedup import first_rows
from staylens.llm.skew import join_groups
from staylens.session import materialize

WORDS = 5
BANDS, DRAWS = 16, 4
#: A shingle's document frequency counts from this share on; below it all shingles have the same, highest weight.
#: It is high, so that a large group of near copies doesn't lose the weight of what its texts share.
COMMON_SHARE = 0.2
#: Document frequencies are counted in a table of this many bits' cells, which is added up in parts.
SHARE_BITS, SHARE_PARTS = 18, 64
ROWS = 1000
HASH_BITS = 44
_MASK = np.uint64((1 << HASH_BITS) - 1)
_LEVEL = 0.25  # weights differ by this much in logarithm when they are sampled
_CELLS = 1 << 16


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: the text's place, the shingle's hash and its number of occurrences."""
    words, sizes = split_words(texts)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    cuts = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    lengths = np.diff(cuts)
    place = (np.arange(len(data)) - np.repeat(cuts[:-1], lengths)).astype(np.uint64)
    values = np.add.reduceat(_mixed(data + (place << np.uint64(8)) + np.uint64(1)), cuts[:-1])
    padded = np.append(_mixed(values), np.zeros(WORDS, np.uint64))
    text = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))  # words from here to the text's end
    value = np.zeros(len(words), np.uint64)
    for i in range(WORDS):
        value = _mixed(value + np.where(left > i, padded[i: i + len(words)], np.uint64(i)))
    starts = (left >= WORDS) | (left == sizes[text]) & (sizes[text] < WORDS)
    keys = np.sort((text[starts].astype(np.uint64) << np.uint64(HASH_BITS)) | (value[starts] & _MASK))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return (keys[first] >> np.uint64(HASH_BITS)).astype(np.int64), keys[first] & _MASK, np.diff(np.append(first, len(keys)))


def shingle_shares(texts: DataFrame) -> np.ndarray:
    """The share of all texts that hold a shingle of each cell; a shingle's cell is the start of its hash.

    Each task counts into a table of fixed size, and the tables are added up part by part.  Counts are exact sums, so they
    don't depend on how texts are dealt.  What a cell's other shingles add on average is taken off."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = np.zeros(1 << SHARE_BITS, np.int64), 0
        for batch in batches:
            size += len(batch)
            for at in range(0, len(batch), ROWS):
                hashes = shingles(batch["text"].slice(at, ROWS))[1]
                counts += np.bincount(_cell(hashes), minlength=len(counts))
        if size:
            parts = counts.reshape(SHARE_PARTS, -1)
            yield pa.record_batch({"part": np.arange(SHARE_PARTS), "counts": [p.tobytes() for p in parts], "size": np.full(SHARE_PARTS, size)})

    def add(tables: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in tables["counts"])
        return pa.table({"part": tables["part"][:1], "counts": [total.tobytes()], "size": [sum(tables["size"].to_pylist())]})

    columns = "part long, counts binary, size long"
    parts = texts.select("text").mapInArrow(count, columns).groupBy("part").applyInArrow(add, columns).orderBy("part").collect()
    if not parts:
        return np.zeros(1 << SHARE_BITS)
    counts = np.concatenate([np.frombuffer(p["counts"], np.int64) for p in parts])
    return np.maximum(counts - counts.mean(), 0) / parts[0]["size"]


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(HASH_BITS - SHARE_BITS)).astype(np.int64)


def weigh(hashes: np.ndarray, times: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Occurrences times inverse document frequency."""
    return times * np.log1p(1 / np.maximum(shares[_cell(hashes)], COMMON_SHARE))


@lru_cache(maxsize=64)
def _draws(level: int) -> np.ndarray:
    """The sampling values of a weight in each of 65,536 cells, as sortable bits: ln(c) - r (t - b + 1) with gamma
    draws r and c, a uniform b, and t = floor(ln(weight) / r + b)."""
    rng = np.random.default_rng(5)
    r, c, b = rng.gamma(2, 1, _CELLS), rng.gamma(2, 1, _CELLS), rng.random(_CELLS)
    value = np.log(c) - r * (np.floor(level * _LEVEL / r + b) - b + 1)
    bits = value.astype(np.float32).view(np.int32).astype(np.int64)
    return (np.where(bits < 0, ~bits & 0xFFFFFFFF, bits | 0x80000000).astype(np.uint64)) << np.uint64(32)


def sample(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text that has shingles a row of ``BANDS * DRAWS`` drawn shingles."""
    levels = np.round(np.log(weights) / _LEVEL).astype(np.int64)
    lowest = int(levels.min())
    table = np.concatenate([_draws(level) for level in range(lowest, int(levels.max()) + 1)])
    row = ((levels - lowest) * _CELLS).astype(np.uint64)
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    base = _mixed(hashes + np.uint64(1))
    factors = _mixed(np.arange(1, BANDS * DRAWS + 1, dtype=np.uint64)) | np.uint64(1)
    drawn = np.empty((BANDS * DRAWS, len(starts)), np.uint64)
    for k, factor in enumerate(factors):
        place = base * factor
        drawn[k] = np.minimum.reduceat(table[row + (place >> np.uint64(48))] | ((place >> np.uint64(16)) & np.uint64(0xFFFFFFFF)), starts)
    return (_mixed(drawn) >> np.uint64(32)).astype(np.uint32).T


def similarity(a: np.ndarray, a_weights: np.ndarray, b: np.ndarray, b_weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted sets of shingles."""
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = b[at] == a
    shared = np.minimum(a_weights[both], b_weights[at[both]]).sum()
    return float(shared / (a_weights.sum() + b_weights.sum() - shared))


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node of ``links`` (``a``, ``b``)."""
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).withColumn("label", F.least("node", "label")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("to"), F.col("label").alias("old"))
        jump = labels.select(F.col("node").alias("to"), F.col("label").alias("next"))
        new = materialize(closer.join(jump, "to", "left").select("node", F.coalesce(F.least("to", "next"), "to").alias("label"), "old"), "labels")
        labels = new.select("node", "label")
        if new.where("label != old").isEmpty():
            return labels


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _text_classes(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The ``key`` of each document's text, and for each distinct text its ``key``, ``first_id``, ``copies`` and the
    ``label`` of its group."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", _text_key(F.col("text")))
    common = context.broadcast(shingle_shares(texts))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                text, hashes, times = shingles(rows["text"])
                drawn = [None] * len(rows)
                if len(text):
                    for i, values in zip(np.unique(text), sample(text, hashes, weigh(hashes, times, common.value))):
                        drawn[i] = values.tobytes()
                yield pa.record_batch({"doc_id": rows["doc_id"], "key": rows["key"], "drawn": pa.array(drawn, pa.binary())})

    drawn = materialize(texts.select("doc_id", "key", "text").mapInArrow(draw, "doc_id long, key binary, drawn binary"), "drawn")
    distinct = materialize(drawn.groupBy("key").agg(F.first("drawn").alias("drawn"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "distinct-texts")

    classes = distinct.join(_link(texts, distinct, common, threshold), F.col("key") == F.col("node"), "left")
    return drawn.select("doc_id", "key"), materialize(
        classes.select("key", "first_id", "copies", F.coalesce("label", "key").alias("label")), "text-classes")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each document: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its group), ``class_size`` and
    ``kept`` (true for the documents with that id)."""
    rows, classes = _text_classes(docs, threshold)
    groups = classes.groupBy("label").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    found = materialize(join_groups(classes, materialize(groups, "classes"), "label", "class_size").select("key", "copies", "class_id", "class_size"), "text-groups")
    rows = join_groups(rows, found, "key", "copies")
    return rows.select("doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


#: Leaders per bucket in each round.  In a bucket with no more texts than that, all of them lead, so all are compared.
LEADERS = (1, 8)


def _link(texts: DataFrame, distinct: DataFrame, common, threshold: float) -> DataFrame:
    """``node`` and ``label`` for the distinct texts that are similar to another one."""
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("drawn", i * (4 * DRAWS) + 1, F.lit(4 * DRAWS)))))
    members = distinct.where("drawn is not null").select("key", band.alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(members.join(sizes, "bucket"), "bucket-members")
    # a text with few changes meets the most others, and others are most alike to it, so it leads
    company = members.groupBy("key").agg(F.sum("size").alias("company"))
    members = materialize(members.join(company, "key"), "bucket-members")

    # the shingles of the texts that share a bucket with another one
    wanted = members.select("key").distinct().join(distinct, "key").select(F.col("key").alias("_key"), "first_id")
    candidates = texts.join(wanted, (texts["key"] == wanted["_key"]) & texts["doc_id"].eqNullSafe(wanted["first_id"]), "left_semi")

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                text, hashes, times = shingles(rows["text"])
                weights, cuts = weigh(hashes, times, common.value), np.searchsorted(text, np.arange(1, len(rows)))
                yield pa.record_batch({"key": rows["key"], "shingles": [x.tobytes() for x in np.split(hashes, cuts)],
                                       "weights": [x.astype(np.float32).tobytes() for x in np.split(weights, cuts)]})

    weights = candidates.select("key", "text").mapInArrow(weighed, "key binary, shingles binary, weights binary")
    weights = materialize(weights.dropDuplicates(["key"]), "shingles")

    links, labels = None, None
    for leaders in (*LEADERS, None):
        rows = members.withColumn("label", F.col("key")) if labels is None else members.join(
            labels, F.col("key") == F.col("node"), "left").select("key", "bucket", "size", "company", F.coalesce("label", "key").alias("label"))
        mixed = rows.groupBy("bucket").agg(F.min("label").alias("_a"), F.max("label").alias("_b")).where("_a != _b").select("bucket")
        rows = materialize(rows.join(mixed, "bucket"), "mixed-buckets")
        if leaders is None:
            rows = rows.where(F.col("size") > LEADERS[-1])
        if rows.isEmpty():
            break
        pairs = _led_pairs(rows, leaders) if leaders else _close_pairs(rows.groupBy("key").agg(F.first("label").alias("label")), weights, threshold)
        verified = materialize(_verified(pairs, distinct, weights, threshold), "links")
        links = verified if links is None else links.union(verified)
        if leaders or not verified.isEmpty():
            labels = connect(links)
    return labels if labels is not None else distinct.select(F.col("key").alias("node"), F.col("key").alias("label")).limit(0)


def _led_pairs(rows: DataFrame, leaders: int) -> DataFrame:
    """Pairs of each text and the leaders of its buckets that have another label."""
    part = F.when(F.col("size") <= leaders, F.xxhash64("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(leaders)))
    first = materialize(rows.groupBy("bucket", part.alias("_part")).agg(
        F.max(F.struct("company", "key", "label")).alias("leader"), F.first("size").alias("size")).drop("_part"), "leaders")
    pairs = join_groups(rows.drop("size", "company"), first, "bucket", "size").where("label != leader.label")
    return pairs.select(F.least("key", "leader.key").alias("a"), F.greatest("key", "leader.key").alias("b")).distinct()


def _close_pairs(texts: DataFrame, weights: DataFrame, threshold: float) -> DataFrame:
    """Every pair of ``texts`` with different labels that can be similar, and few others.

    Shingles are put in order, the rarest first.  From the first shingle that two similar texts share, each of them
    must still hold the weight that the threshold asks them to share, so they meet at a shingle near their start.  What
    only one label has can't be shared by such a pair and isn't counted."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, label, hashes, held in zip(*(batch[c] for c in ("key", "label", "shingles", "weights"))):
                hashes, held = np.frombuffer(hashes.as_buffer(), np.int64), np.frombuffer(held.as_buffer(), np.float32).astype(float)
                yield pa.record_batch({"key": pa.repeat(key, len(held)), "label": pa.repeat(label, len(held)),
                                       "total": np.full(len(held), held.sum()), "shingle": hashes, "weight": held})

    rows = weights.join(texts, "key").select("key", "label", "shingles", "weights")
    rows = materialize(rows.mapInArrow(spread, "key binary, label binary, total double, shingle long, weight double"), "shingle-rows")
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("label").alias("_a"), F.max("label").alias("_b"))
    counts = materialize(counts.where("_a != _b").select("shingle", "n"), "shared-shingles")
    order = Window.partitionBy("key").orderBy(F.desc("n"), F.desc("shingle"))
    rows = join_groups(rows, counts, "shingle", "n").withColumn("left", F.sum("weight").over(order) * (1 + 1e-6))
    rows = materialize(rows.where(F.col("left") >= threshold * F.col("total")).select("shingle", "key", "label", "total", "left"), "first-shingles")

    # two texts with different labels can't both have a shingle's main label, so one side goes without it
    main = rows.groupBy("shingle", "label").count().groupBy("shingle").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), F.sum("count").alias("_n"))
    others = join_groups(rows, materialize(main, "main-labels"), "shingle", "_n").drop("_n").where("label != main").drop("main")
    a, b = others.alias("a"), rows.alias("b")
    needed = threshold / (1 + threshold) * (F.col("a.total") + F.col("b.total"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label")) & (F.least("a.left", "b.left") >= needed))
    return pairs.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct()


def _verified(pairs: DataFrame, distinct: DataFrame, weights: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose similarity is at least ``threshold``.

    The share of equal draws estimates it with a deviation of at most 1 / 16; pairs five deviations short of the
    threshold aren't compared by their shingles."""
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col("key").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in table.columns if c != "key"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = (threshold - 5 / np.sqrt(4 * BANDS * DRAWS)) * BANDS * DRAWS
        for batch in batches:
            drawn = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, BANDS * DRAWS) for c in ("a_drawn", "b_drawn")]
            yield batch.select(["a", "b"]).filter(pa.array((drawn[0] == drawn[1]).sum(1) >= least))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"shingles": np.uint64, "weights": np.float32}
        for batch in batches:
            columns = [(batch[f"{s}_{c}"], kind) for s in "ab" for c, kind in kinds.items()]
            keep = [similarity(*(np.frombuffer(c[i].as_buffer(), kind) for c, kind in columns)) >= threshold for i in range(len(batch))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    drawn = distinct.select("key", "drawn")
    pairs = pairs.join(side(drawn, "a"), "a").join(side(drawn, "b"), "b").mapInArrow(likely, "a binary, b binary")
    return pairs.join(side(weights, "a"), "a").join(side(weights, "b"), "b").mapInArrow(similar, "a binary, b binary")


def keep_one(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each group, with its own columns: that with the smallest id, if it has one."""
    classes = _text_classes(docs, threshold)[1]
    first = F.min_by("key", F.struct(F.col("first_id").isNull(), "first_id", "key"))
    kept = classes.groupBy("label").agg(first.alias("key")).select("key")
    return first_rows(docs, _text_key(F.col("text"))).join(kept, "key", "left_semi").select("_row.*")
