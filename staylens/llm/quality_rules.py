"""Quality rules: simple text counts, and the distance of a document's histograms from those of its language.

Each document gets two histograms: of character classes, and of the corpus's most common words.  Both are compared
with the reference of the document's language, summed over all documents of that language, by Jensen-Shannon
distance (0: equal, 1: nothing in common).  A document whose histogram is further away than the limit fails, unless
it is too short for its histogram to mean anything.

Odd input: null text counts as no text and fails as too short; a document without a language has nothing to be
compared with, so its distances are null and only the counts decide; an empty table gives an empty result; repeated
rows are judged alike, each for itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.skew import join_groups
from staylens.llm.text import white_words
from staylens.session import materialize

#: Character classes in the order in which they are counted; what none of them holds is the last class, "other".
CHARACTER_CLASSES = [r"\p{Ll}+", r"\s+", r"[.,;:!?'\"()-]+", r"[#*$%&|<>]+", r"\p{Lu}+", r"\p{Nd}+"]
SYMBOLS = 3


@dataclass(frozen=True)
class QualityLimits:
    """When a document fails.  ``common_words`` is how many words the word histograms tell apart."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.3
    max_word_distance: float = 0.4
    min_characters_for_histogram: int = 200
    min_words_for_histogram: int = 100
    common_words: int = 32


def _repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice among ``words``.

    Windows become one long each: 34 bits of hash over 30 bits of position.  Sorting these puts equal windows side
    by side; only windows with such a neighbour are compared by their words.
    """
    starts = F.when(F.size(words) > 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    keys = F.sort_array(F.transform(starts, lambda i: F.shiftleft(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), 30).bitwiseOR(i.cast("long"))))

    def alike(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftright(a, 30) == F.shiftright(b, 30), F.lit(False))

    def suspects(keys: Column) -> Column:
        return F.filter(keys, lambda key, i: alike(key, F.get(keys, i + 1)) | alike(key, F.get(keys, i - 1)))

    def repeated(keys: Column) -> Column:
        windows = F.array_sort(F.transform(keys, lambda key: _window(words, key.bitwiseAND((1 << 30) - 1).cast("int"))))
        return _bind(windows, lambda w: F.filter(w, lambda x, i: F.coalesce(
            x["words"] == F.get(w, i + 1)["words"], F.lit(False)) | F.coalesce(
            x["words"] == F.get(w, i - 1)["words"], F.lit(False))))

    return _bind(keys, lambda k: _bind(suspects(k), lambda s: F.when(F.size(s) == 0, 0).otherwise(F.size(
        F.array_distinct(F.flatten(F.transform(repeated(s), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))))))


def _window(words: Column, at: Column) -> Column:
    return F.struct(F.array(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2)).alias("words"), at.alias("at"))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _duplicate_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.sort_array(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    return _bind(lines, lambda s: F.size(F.filter(s, lambda line, i: (i > 0) & (line == F.get(s, F.greatest(i - 1, F.lit(0)))))))


def _histograms(docs: DataFrame, common: list[str]) -> DataFrame:
    """``docs`` (with a column ``_words``) plus ``_characters`` and ``_common``: counts by class, and by common word."""
    rest, counts = F.coalesce(F.col("text"), F.lit("")), []
    for i, pattern in enumerate(CHARACTER_CLASSES):  # each pass leaves less text to the next
        docs = docs.withColumn(f"_rest{i}", F.regexp_replace(rest, pattern, ""))
        counts.append(F.char_length(rest) - F.char_length(f"_rest{i}"))
        rest = F.col(f"_rest{i}")
    known = F.array(*map(F.lit, common)) if common else F.array().cast("array<string>")
    found = F.filter("_words", lambda w: w.isin(common)) if common else F.array().cast("array<string>")
    marks = F.sequence(F.lit(1), F.lit(len(common) + 1))  # one mark for each word, so that each has a first position
    found = F.sort_array(F.concat(F.transform(found, lambda w: F.array_position(known, w).cast("int")), marks))
    docs = docs.withColumn("_characters", F.array(*counts, F.char_length(rest)).cast("array<double>"))
    docs = docs.withColumn("_found", found)
    each = [F.array_position("_found", F.lit(k + 2)) - F.array_position("_found", F.lit(k + 1)) - 1 for k in range(len(common))]
    other = F.size("_words") - F.size("_found") + len(common) + 1
    return docs.withColumn("_common", F.array(*each, other).cast("array<double>"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda x, y: x + y)


def _distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of counts; 0 if either sums to 0."""
    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def distance(t: Column) -> Column:
        parts = F.zip_with(counts, reference, lambda a, b: half(a / t["n"], b / t["m"]) + half(b / t["m"], a / t["n"]))
        return F.when((t["n"] > 0) & (t["m"] > 0), F.sqrt(F.greatest(F.lit(0.0), 0.5 * _total(parts)))).otherwise(0.0)

    return _bind(F.struct(_total(counts).alias("n"), _total(reference).alias("m")), distance)


def _common_words(docs: DataFrame, k: int) -> list[str]:
    """The ``k`` most frequent words of all documents, from a mergeable sketch of bounded size."""
    top = docs.select(F.explode(white_words(F.col("text"))).alias("w")).agg(F.expr(f"approx_top_k(w, {k}, 10000)").alias("top"))
    return sorted(x["item"] for x in top.first()["top"] or [])


def judge(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Each row of ``docs`` (it needs ``text`` and ``lang``) as a struct ``_row``, and a struct ``quality`` with the counts, the two
    distances, ``base_failed`` and the verdict ``kept``.  Two passes gather the references, one for each language."""
    common = _common_words(docs, limits.common_words)
    sizes = {"_characters": len(CHARACTER_CLASSES) + 1, "_common": len(common) + 1}

    def summed(rows: DataFrame, value) -> list[Column]:
        return [F.array(*(F.coalesce(F.sum(value(c, i)), F.lit(0.0)) for i in range(n))).alias(f"_ref{c}") for c, n in sizes.items()]

    # no language is a key like any other, so that its rows are dealt out too if they are many
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    plain = docs.select("text", language.alias("_language"), white_words(F.col("text")).alias("_words"))
    references = materialize(_histograms(plain, common).groupBy("_language").agg(
        F.count("*").alias("_n"), *summed(plain, lambda c, i: F.get(c, F.lit(i)))), "language-histograms")

    keep = [F.col(f"`{c}`") for c in docs.columns]
    rows = join_groups(docs.select(F.struct(*keep).alias("_row"), language.alias("_language")), references, "_language", "_n", "left")
    own = [F.when(F.col("_language") != "", F.col(f"_ref{c}")).alias(f"_ref{c}") for c in sizes]
    rows = _histograms(rows.select("_row", "_row.text", white_words(F.col("_row.text")).alias("_words"), *own), common)
    words = F.col("_words")
    rows = rows.select(
        "_row", F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.get("_characters", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.coalesce(_duplicate_lines(F.col("text")), F.lit(0)).cast("long").alias("n_dup_lines"),
        _repeat_words(words).cast("long").alias("n_repeat_words"), F.coalesce(F.char_length("text"), F.lit(0)).alias("_chars"),
        *(F.when(F.col(f"_ref{c}").isNotNull(), _distance(F.col(c), F.col(f"_ref{c}"))).alias(f"{name}_distance")
          for c, name in (("_characters", "character"), ("_common", "word"))))
    n = F.col("n_words")
    failed = (n < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * n)
    strange = (((F.col("_chars") >= limits.min_characters_for_histogram) & (F.col("character_distance") > limits.max_character_distance))
               | ((n >= limits.min_words_for_histogram) & (F.col("word_distance") > limits.max_word_distance)))
    quality = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                       (~failed & ~F.coalesce(strange, F.lit(False))).alias("kept"), "character_distance", "word_distance")
    # a generator between them keeps Spark from computing all of this again for a filter on the verdict
    return rows.select("_row", F.explode(F.array(quality)).alias("quality"))


def quality_report(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row for each document: ``doc_id``, the counts, ``base_failed``, ``kept`` and the two distances."""
    return judge(docs, limits).select("_row.doc_id", "quality.*")


def keep_good(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs, limits).where("quality.kept").select("_row.*")
