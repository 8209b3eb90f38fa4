"""Language-model scores from a Brown class-based bigram model.

A word's probability is that of its class after the previous word's class, times that of the word in its class.
Counts cover every word of every training document.  First classes come from exchange clustering of units, which are
the most frequent words, and all other words by their ending.  Then the classes before and after every distinct word are
counted, and in a few passes each word by itself moves to the class whose neighbours are most like its own.

Words above a fixed share of the training text are few, whatever its size, and are sent to all tasks.  The others are
rare, so no key is hot when their occurrences are joined with their classes and counts.

Odd input: null or empty text is the end token alone; without training documents every word is unknown; rows that
repeat an id are scored each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import materialize

#: Words with this share of the training tokens are sent to all tasks: a million at most.
FREQUENT_SHARE = 1e-6
#: For first classes, the most frequent words are units of their own; the rest form this many by their last two bytes.
WORD_UNITS, ENDINGS = 500, 127
END = WORD_UNITS + ENDINGS
UNITS = END + 1
CLASSES = 48
PASSES = 3
ROWS = 2000

_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts between ASCII white space, A-Z lower-cased, and how many each text has."""
    texts = pa.array(texts, pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    ends = offsets - offsets[0]
    solid = ~_WHITE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    first = ends[:-1][np.diff(ends) > 0]
    starts[first] = solid[first]
    starts = np.flatnonzero(starts)
    places = np.append(0, np.cumsum(solid))
    cuts = np.append(places[starts], places[-1])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(_LOWER[data[solid]])])
    return words, np.diff(np.searchsorted(starts, ends))


def _endings(words: pa.Array) -> np.ndarray:
    """The ending of each word, from 0 to ``ENDINGS`` - 1."""
    cuts = np.frombuffer(words.buffers()[1], np.int64)[words.offset: words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"\0", np.uint8).astype(np.int64)
    last = data[np.maximum(cuts[1:] - 1, 0)]
    before = np.where(np.diff(cuts) > 1, data[np.maximum(cuts[1:] - 2, 0)], 0)
    return (before * 31 + last) % ENDINGS


@dataclass
class Vocabulary:
    """The frequent words with their counts and labels, which are units or classes; a label for each ending, which
    other words get; and that of a text's end."""

    words: pa.Array
    counts: np.ndarray
    labels: np.ndarray
    endings: np.ndarray
    end: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's label, and its count, or -1 if it isn't frequent."""
        at = pc.index_in(words, self.words).fill_null(-1).to_numpy(zero_copy_only=False)
        return np.where(at >= 0, np.append(self.labels, 0)[at], self.endings[_endings(words)]), np.append(self.counts, -1)[at]


def _units(words: pa.Array, counts: np.ndarray) -> Vocabulary:
    """Frequent words, the most frequent first, labelled with their units."""
    places = np.arange(len(words))
    return Vocabulary(words, counts, np.where(places < WORD_UNITS, places, WORD_UNITS + _endings(words)), WORD_UNITS + np.arange(ENDINGS), END)


def count_words(docs: DataFrame) -> DataFrame:
    """Every word with its number of occurrences, ``word`` binary and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(split_words(batch["text"])[0])
            yield pa.record_batch({"word": found.field(0).cast(pa.binary()), "n": found.field(1)})

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each unit follows each other one; a text starts after an end."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                units = _sequence(*split_words(batch["text"].slice(at, ROWS)), shared.value)[0]
                pairs += np.bincount(np.append(END, units[:-1]) * UNITS + units, minlength=UNITS * UNITS)
        seen = np.flatnonzero(pairs)
        yield pa.record_batch({"pair": pa.array(seen, pa.int32()), "n": pairs[seen]})

    rows = docs.select("text").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(UNITS * UNITS)
    pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return pairs.reshape(UNITS, UNITS)


def _sequence(words: pa.Array, sizes: np.ndarray, vocabulary: Vocabulary):
    """The labels of all tokens, each text closed by its end; each text's first token; which tokens are words; and the
    distinct words, their counts and each word's place among them."""
    coded = words.dictionary_encode()
    labels, counts = vocabulary.look_up(coded.dictionary)
    which = coded.indices.to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes + 1) - sizes - 1
    sequence = np.full(len(words) + len(sizes), vocabulary.end, np.int64)
    inside = np.ones(len(sequence), bool)
    inside[starts + sizes] = False
    sequence[inside] = labels[which]
    return sequence, starts, inside, coded.dictionary, counts, which


def exchange_clusters(pairs: np.ndarray, classes: int, passes: int = 10) -> np.ndarray:
    """A class for each unit: each in turn moves to the class that gives the pairs the highest likelihood.  ``END`` is
    the last unit and keeps the last class for itself."""
    def plogp(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    size = pairs.sum(1) + pairs.sum(0)
    order = [u for u in np.argsort(-size, kind="stable") if u != len(pairs) - 1 and size[u]]
    own = np.zeros(len(pairs), np.int64)
    own[order] = np.arange(len(order)) % (classes - 1)
    own[-1] = classes - 1
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    for _ in range(passes):
        moved = 0
        for u in order:
            after, before, twice = pairs[u] @ member, pairs[:, u] @ member, pairs[u, u]
            old = own[u]
            after[old] -= twice
            before[old] -= twice
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            grown_rows, grown_columns = plogp(table + after) - plogp(table), plogp(table + before[:, None]) - plogp(table)
            gain = grown_rows.sum(1) + grown_columns.sum(0) - np.diag(grown_rows) - np.diag(grown_columns)
            gain += plogp(np.diag(table) + after + before + twice) - plogp(np.diag(table))
            for side, more in ((table.sum(1), after.sum() + twice), (table.sum(0), before.sum() + twice)):
                gain -= plogp(side + more) - plogp(side)
            new = int(np.argmax(gain[:-1]))
            own[u] = new
            member[u] = np.eye(classes)[new]
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
            moved += new != old
        if not moved:
            break
    return own


def count_contexts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every ``word`` with its ``contexts``: how often (``n``) each class comes before it (``context`` is the class), and
    after it (``context`` is the class plus ``CLASSES``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                classes, _, inside, names, _, which = _sequence(*split_words(batch["text"].slice(at, ROWS)), shared.value)
                before, after = np.append(CLASSES - 1, classes[:-1])[inside], np.append(classes[1:], 0)[inside]
                keys, n = np.unique(np.append(which * 2 * CLASSES + before, which * 2 * CLASSES + CLASSES + after), return_counts=True)
                yield pa.record_batch({"word": names.take(pa.array(keys // (2 * CLASSES), pa.int64())).cast(pa.binary()),
                                       "context": pa.array(keys % (2 * CLASSES), pa.int32()), "n": n})

    rows = docs.select("text").mapInArrow(count, "word binary, context int, n long").groupBy("word", "context").agg(F.sum("n").alias("n"))
    return rows.groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("contexts"))


def closest_classes(table: np.ndarray, word: np.ndarray, context: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The class that gives each word's contexts the highest likelihood.  ``table`` counts contexts by class; ``word``,
    ``context`` and ``n`` list the words' contexts in the words' order.

    All words move at once, so each is held against the classes as they were; an empty one is no better than average."""
    share = 2 * table.sum(0) / max(table.sum(), 1)
    bits = np.log((table + 5 * share + 1e-9) / (table.sum(1, keepdims=True) / 2 + 5))[:-1].T
    found = np.bincount(word * len(bits) + context, n, (word[-1] + 1) * len(bits)).reshape(-1, len(bits))
    return (found @ np.ascontiguousarray(bits)).argmax(axis=1)


def assign_classes(contexts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word``, ``class`` and number of occurrences ``n`` of every word, after ``PASSES`` passes over the words' contexts
    that start with the classes of ``vocabulary``."""
    context = contexts.sparkSession.sparkContext

    def moved(batches: Iterator[pa.RecordBatch], shared) -> Iterator[tuple]:
        vocabulary, table = shared.value
        for batch in batches:
            # looking words up starts with an index of the whole vocabulary, so a batch does it once
            first = vocabulary.look_up(batch["word"].cast(pa.large_binary()))[0] if table is None else None
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                found = rows["contexts"].flatten()
                word = np.repeat(np.arange(len(rows)), rows["contexts"].value_lengths().to_numpy())
                near, n = found.field("context").to_numpy(), found.field("n").to_numpy().astype(float)
                own = closest_classes(table, word, near, n) if table is not None else first[at:at + 500]
                yield rows["word"], own, word, near, n

    def summed(shared):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(2 * CLASSES * CLASSES)
            for _, own, word, near, n in moved(batches, shared):
                sums += np.bincount(own[word] * 2 * CLASSES + near, n, len(sums))
            seen = np.flatnonzero(sums)
            yield pa.record_batch({"cell": pa.array(seen, pa.int32()), "n": sums[seen].astype(np.int64)})
        return count

    def named(shared):
        def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words, own, word, _, n in moved(batches, shared):
                yield pa.record_batch({"word": words, "class": pa.array(own, pa.int32()), "n": (np.bincount(word, n, len(own)) / 2).astype(np.int64)})
        return name

    table = None
    for _ in range(PASSES):
        rows = contexts.mapInArrow(summed(context.broadcast((vocabulary, table))), "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        table = np.zeros((CLASSES, 2 * CLASSES))
        table.flat[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return contexts.mapInArrow(named(context.broadcast((vocabulary, table))), "word binary, class int, n long")


def _known_classes(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The classes of all tokens with those of rare words put in, and each text's first token; for each rare word its
    text and its count."""
    classes = np.frombuffer(b"".join(rows["classes"].to_pylist()), np.uint8).astype(np.int64)
    sizes = pc.binary_length(rows["classes"]).to_numpy()
    starts = np.cumsum(sizes) - sizes
    found = rows["rare"].flatten()
    text = np.repeat(np.arange(len(rows)), rows["rare"].value_lengths().fill_null(0).to_numpy())
    classes[starts[text] + found.field("at").to_numpy()] = found.field("class").to_numpy()
    return classes, starts, text, found.field("n").to_numpy()


def score(docs: DataFrame, training: Column) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts alone), ``score`` (by the class model) and ``perplexity``."""
    context = docs.sparkSession.sparkContext
    learned = docs.where(training)
    table = materialize(count_words(learned), "word-counts")
    texts = learned.count()
    words, tokens = table.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = tokens + texts, words + (texts > 0)
    limit = max(1.0, FREQUENT_SHARE * total)

    def frequent(rows: DataFrame) -> pa.Table:
        return rows.where(F.col("n") >= limit).toArrow().sort_by([("n", "descending"), ("word", "ascending")])

    top = frequent(table)
    units = _units(top["word"].combine_chunks().cast(pa.large_binary()), top["n"].to_numpy())
    own = exchange_clusters(count_pairs(learned, units), CLASSES)
    first = Vocabulary(units.words, units.counts, own[units.labels], own[units.endings], CLASSES - 1)
    classes = materialize(assign_classes(materialize(count_contexts(learned, first), "contexts"), first), "word-classes")
    top = frequent(classes)
    vocabulary = context.broadcast(Vocabulary(top["word"].combine_chunks().cast(pa.large_binary()), top["n"].to_numpy(),
                                              top["class"].to_numpy().astype(np.int64), first.endings, first.end))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's classes and what the frequent words tell, and the words whose classes and counts are open."""
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                words, sizes = split_words(rows["text"])
                found, starts, _, names, counts, which = _sequence(words, sizes, vocabulary.value)
                text = np.repeat(np.arange(len(sizes)), sizes)
                chances = np.append(np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 0.5), 0), 0)
                open_ = np.flatnonzero(counts[which] < 0)
                place = open_ - (np.cumsum(sizes) - sizes)[text[open_]]
                rare = pa.StructArray.from_arrays([names.take(pa.array(which[open_], pa.int64())).cast(pa.binary()), pa.array(place, pa.int32())], ["word", "at"])
                cuts = np.searchsorted(text[open_], np.arange(len(sizes) + 1))
                yield pa.record_batch({
                    "row": row + np.arange(len(sizes)), "doc_id": rows["doc_id"], "learned": rows["learned"],
                    "classes": pa.array([x.tobytes() for x in np.split(found.astype(np.uint8), starts[1:])], pa.binary()),
                    "chance": np.bincount(text, chances[which], len(sizes)).astype(float), "rare": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rare)})
                row += len(sizes)

    coded = materialize(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("learned")).mapInArrow(
        code, "row long, doc_id long, learned boolean, classes binary, chance double, rare array<struct<word: binary, at: int>>"), "coded")
    rare = coded.select("row", F.inline("rare")).join(classes.where(F.col("n") < limit), "word")
    rare = rare.groupBy("row").agg(F.collect_list(F.struct("at", "class", "n")).alias("rare"))
    coded = coded.select("row", "doc_id", "learned", "classes", "chance", F.size("rare").alias("open")).join(rare, "row", "left")
    coded = materialize(coded, "coded")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                found = _known_classes(batch.slice(at, ROWS))[0]
                pairs += np.bincount(np.append(CLASSES - 1, found[:-1]) * CLASSES + found, minlength=len(pairs))
        yield pa.record_batch({"pair": pa.array(np.arange(len(pairs)), pa.int32()), "n": pairs})

    steps = np.zeros(CLASSES * CLASSES)
    for pair, n in coded.where("learned").select("classes", "rare").mapInArrow(follow, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        steps[pair] = n
    steps = steps.reshape(CLASSES, CLASSES)
    share = (steps.sum(0) + 0.5) / (steps.sum() + 0.5 * CLASSES)
    steps = np.log10((steps + 5 * share) / (steps.sum(1, keepdims=True) + 5))
    # tokens and distinct words of each class, for the words' probabilities in it; an end is certain in its own
    room = np.full(CLASSES, 0.5)
    for own_class, n, different in classes.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        room[own_class] = n + 0.5 * (different + 1)
    room = np.log10(room)
    room[-1] = 0
    base_room = np.log10(total + 0.5 * (distinct + 1))
    model = context.broadcast((steps, room))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, room = model.value
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                if not len(rows):
                    continue
                found, starts, text, counts = _known_classes(rows)
                sizes = np.diff(np.append(starts, len(found)))
                seen, open_ = np.bincount(text, minlength=len(rows)), rows["open"].to_numpy()
                chance = rows["chance"].to_numpy() + np.bincount(text, np.log10(counts + 0.5), len(rows)) + (open_ - seen) * np.log10(0.5)
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_tokens": sizes, "n_known": sizes - 1 - open_ + seen + (texts > 0),
                    "base_score": chance + (np.log10(texts + 0.5) - base_room) - (sizes - 1) * base_room,
                    "score": chance + np.add.reduceat(steps[np.append(CLASSES - 1, found[:-1]), found] - room[found], starts)})

    found = coded.select("doc_id", "classes", "chance", "open", "rare").mapInArrow(
        rate, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
                        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
