"""What each document filter removes, in every order in which the filters can run.

Each filter stores a table of the rows that fail it.  For a filter and the filters that ran before it, a left-anti join
with the earlier tables gives the rows that it removes, and a left-semi join those that it would remove as well but that
are already gone.  The outcome depends on which filters ran before, not on their order, so every set of earlier filters
is joined once: both joins do all sets in one pass.  Only failing rows are joined, by their number and without texts.

Odd input: null text counts as empty and a null group as the empty string; a row without an id is older than any other;
rows that repeat an id and text are counted each, and neither is a copy of the other; labels that repeat an id count
once, as the highest; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.skew import join_groups
from staylens.llm.text import white_words
from staylens.session import materialize, scratch_path
from staylens.sources.sinks import write_parquet


def text_failures(text: Column, min_words: int = 100, min_distinct_percent: int = 80, max_capital_percent: int = 10,
                  symbols: str = "[#$%&*|]") -> list[Column]:
    """Four simple filters, each true where a text fails: too short, repetitive, too many capitals, odd symbols."""
    text, words = F.coalesce(text, F.lit("")), white_words(text)
    n_words, capitals = F.size(words), F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [n_words < min_words, 100 * F.size(F.array_distinct(words)) < min_distinct_percent * n_words,
            100 * capitals > max_capital_percent * F.char_length(text), text.rlike(symbols)]


def later_copies(rows: DataFrame) -> DataFrame:
    """The ``row`` numbers whose ``digest`` also belongs to a smaller ``doc_id``."""
    age = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")
    groups = rows.groupBy("digest").agg(F.min(age).alias("oldest"), F.count("*").alias("copies")).where("copies > 1")
    members = join_groups(rows.select("row", "digest", age.alias("age")), materialize(groups, "copied-texts"), "digest", "copies")
    return members.where("age > oldest").select("row")


def audit(docs: DataFrame, filters: Mapping[str, Column], group: Column, labels: DataFrame, copies: str | None = None) -> DataFrame:
    """One row for each group of documents, order of all filters (``filter_order``) and ``step`` from 1.

    ``filters`` maps letters to conditions on ``docs`` that are true where a document fails; ``copies`` is the letter of
    one more filter, which fails texts that an older document holds.  ``labels`` has ``doc_id``, ``good`` and ``toxic``.
    """
    letters = sorted([*filters, *([copies] if copies else [])])
    failed = F.array_compact(F.array(*(F.when(failing, F.lit(letter)) for letter, failing in filters.items())))
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.coalesce(group.cast("string"), F.lit("")).alias("part"),
        failed.alias("failed"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")), "filtered-rows")

    failing = rows.select("row", F.explode("failed").alias("filter"))
    if copies:
        failing = failing.union(later_copies(rows).select("row", F.lit(copies)))
    path = scratch_path(rows.sparkSession, "failing-ids")
    write_parquet(failing, path, ["filter"])  # a table for each filter
    failing = rows.sparkSession.read.schema("row long, filter string").parquet(path)

    counts = _joined(failing, rows, labels, letters)
    parts = rows.groupBy("part").agg(F.count("*").alias("documents"))
    return _by_order(parts, counts, letters)


def _joined(failing: DataFrame, rows: DataFrame, labels: DataFrame, letters: list[str]) -> DataFrame:
    """For each part, filter and set of ``earlier`` filters: how many rows it removes and finds gone."""
    best = labels.groupBy("doc_id").agg(F.max(F.col("good").cast("int")).alias("good"), F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = rows.select("row", "doc_id", "part").join(failing.select("row").distinct(), "row", "left_semi").join(best, "doc_id", "left")
    known = known.select("row", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))

    sets = [F.lit("".join(s)) for n in range(len(letters)) for s in combinations(letters, n)]
    earlier = F.filter(F.array(*sets), lambda s: ~F.contains(s, F.col("filter")))
    tried = failing.join(known, "row").withColumn("earlier", F.explode(earlier))
    gone = failing.select(F.col("row").alias("_row"), F.col("filter").alias("_filter"))
    before = (F.col("row") == F.col("_row")) & F.contains(F.col("earlier"), F.col("_filter"))

    removed = tried.join(gone, before, "left_anti").groupBy("part", "filter", "earlier").agg(
        F.count("*").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"))
    redundant = tried.join(gone, before, "left_semi").groupBy("part", "filter", "earlier").agg(F.count("*").alias("redundant"))
    return materialize(removed.join(redundant, ["part", "filter", "earlier"], "full"), "filter-counts")


def _by_order(parts: DataFrame, counts: DataFrame, letters: list[str]) -> DataFrame:
    """The counts of each set of earlier filters, told for every order of the filters."""
    orders = F.explode(F.array(*(F.lit("".join(p)) for p in permutations(letters))))
    steps = parts.withColumn("filter_order", orders).select("*", F.posexplode(F.split("filter_order", "")).alias("at", "filter"))
    earlier = F.array_join(F.array_sort(F.split(F.substring("filter_order", F.lit(1), F.col("at")), "")), "")
    n = len(letters)
    before = F.length("earlier")
    orders_of_set = F.element_at(F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n))), before + 1)
    each = counts.groupBy("part", "filter").agg(
        F.sum(F.when(before == n - 1, F.col("removed"))).alias("unique_fails"), F.sum(F.col("removed") * orders_of_set).alias("shapley"))

    found = steps.withColumn("earlier", earlier).join(counts, ["part", "filter", "earlier"], "left").join(each, ["part", "filter"], "left")
    so_far = Window.partitionBy("part", "filter_order").orderBy("at")
    kept = F.col("documents") - F.sum(F.coalesce("removed", F.lit(0))).over(so_far)
    names = ["removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return found.select("part", "filter_order", (F.col("at") + 1).alias("step"), kept.alias("kept"),
                        *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names))
