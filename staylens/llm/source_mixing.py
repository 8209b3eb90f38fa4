"""Mixing sources to target weights with a budget that flows down a tree such as domain, language, source.

A budget of tokens is shared among the branches of each node by weight.  A branch that holds too little gives all it
has, and what it leaves open is shared among its siblings; only what a whole node can't fill goes to its ancestors'
other branches.  Each leaf then takes documents in a seeded random order until its budget is full, in several epochs
if that is allowed.  A whole epoch takes every document, so the order only decides what the last epoch takes.

Odd input: null and empty names share one branch; null or empty text has no tokens and is never taken; rows that
repeat id and text are taken together; branches without a weight get ``default_weight``; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.skew import join_groups
from staylens.session import materialize

#: A leaf's random order is cut into this many parts; only the part in which its budget ends is ordered row by row.
PARTS = 1 << 14
#: Parts are first added up in blocks of this many, so that no task holds all parts of a leaf.
BLOCK = 1 << 7
PLACES = 1 << 44


def rough_tokens(text: Column) -> Column:
    """About the number of tokens of a text: a quarter of its bytes, rounded up."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)


def share_budget(leaves: DataFrame, path: list[str], weights: Mapping[str, float], budget: float,
                 default_weight: float = 1.0) -> DataFrame:
    """``leaves`` (the path columns and ``capacity``) plus ``budget``, the tokens that each leaf shall give.

    ``weights`` maps names of branches, at any level, to their weight among their siblings.  In order of capacity
    by weight, the first branches of a node fill up; the others share what is left by weight.  What lies under a branch
    of weight 0 gets nothing, and doesn't count as held by the branches above it.
    """
    leaves = leaves.withColumn("budget", F.lit(float(budget)))
    pairs = F.create_map(*(F.lit(x) for name, w in weights.items() for x in (name, float(w)))) if weights else None

    def weight_of(name: str) -> Column:
        given = F.lit(None) if pairs is None else F.try_element_at(pairs, F.col(name))
        return F.coalesce(given, F.lit(float(default_weight)))

    usable = F.when(F.least(*map(weight_of, path), F.lit(math.inf)) > 0, F.col("capacity")).otherwise(0)
    for depth, name in enumerate(path):
        parent, branch = path[:depth], path[:depth + 1]
        nodes = leaves.groupBy(*branch).agg(F.sum(usable).cast("double").alias("_holds"), F.max("budget").alias("_given"))
        nodes = nodes.withColumn("_weight", weight_of(name)).where("_weight > 0")
        siblings = Window.partitionBy(*parent or [F.lit(0)]).orderBy(F.col("_holds") / F.col("_weight"), name)
        filled = F.coalesce(F.sum("_holds").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        others = F.sum("_weight").over(siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("_level", (F.col("_given") - filled) / others)
        nodes = nodes.withColumn("_level", F.when(F.col("_holds") > F.col("_weight") * F.col("_level"), F.col("_level")))
        # the level at the first branch that doesn't fill up holds for all that follow it
        level = F.first("_level", ignorenulls=True).over(siblings.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        nodes = nodes.select(*branch, F.coalesce(F.col("_weight") * level, F.col("_holds")).alias("_budget"))
        leaves = leaves.join(nodes, branch, "left").withColumn("budget", F.coalesce("_budget", F.lit(0.0))).drop("_budget")
    return leaves


def _last_begun(rows: DataFrame, order: str) -> DataFrame:
    """For each leaf the row, in the given order, in which the sum of ``_tokens`` passes ``_rest``; ``_rest`` becomes
    what is still open when that row begins."""
    before = F.sum("_tokens").over(Window.partitionBy("_leaf").orderBy(order)) - F.col("_tokens")
    last = rows.withColumn("_before", before).where("_before <= _rest and _before + _tokens > _rest")
    return last.select("_leaf", order, (F.col("_rest") - F.col("_before")).alias("_rest"))


def mix(docs: DataFrame, path: Mapping[str, Column], weights: Mapping[str, float], share: float = 0.5, epochs: int = 1,
        seed: int = 7, default_weight: float = 1.0) -> DataFrame:
    """The taken documents, each as a struct ``_row``, with the path columns, ``tokens``, the leaf's ``budget`` and
    ``copies``, the number of epochs that take the document.

    ``path`` names the levels of the tree from the top and gives their columns.  The budget is ``share`` of all
    tokens; a leaf gives each document at most ``epochs`` times.  A leaf takes the longest prefix of its order that
    fits its budget.
    """
    names = list(path)
    place = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(PLACES))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), rough_tokens(F.col("text")).cast("long").alias("tokens"),
                       place.alias("_place"), *(F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in path.items()))
    rows = rows.where("tokens > 0").withColumn("_leaf", F.to_json(F.struct(*names)))
    light = rows.select("_leaf", *names, "tokens", "_place", F.floor(F.col("_place") / (PLACES // PARTS)).alias("_part"))

    parts = materialize(light.groupBy("_leaf", *names, "_part").agg(F.sum("tokens").alias("_tokens"), F.count("*").alias("_rows")), "leaf-parts")
    leaves = parts.groupBy("_leaf", *names).agg(F.sum("_tokens").alias("_all"), F.sum("_rows").alias("_rows"))
    leaves = leaves.withColumn("capacity", F.col("_all") * epochs)
    whole = leaves.agg(F.coalesce(F.sum("_all"), F.lit(0))).first()[0]
    leaves = share_budget(leaves, names, weights, share * whole, default_weight)
    full = F.floor(F.col("budget") / F.col("_all") + 1e-12)
    leaves = materialize(leaves.select("_leaf", "budget", "_rows", full.alias("_full"), (F.col("budget") - full * F.col("_all")).alias("_rest")), "leaf-budgets")

    # the part of each leaf's order in which the last, partial epoch ends, and the exact place in that part
    parts = parts.withColumn("_block", F.floor(F.col("_part") / BLOCK))
    blocks = parts.groupBy("_leaf", "_block").agg(F.sum("_tokens").alias("_tokens")).join(leaves.select("_leaf", "_rest"), "_leaf")
    ends = _last_begun(parts.join(_last_begun(blocks, "_block"), ["_leaf", "_block"]), "_part")
    inside = light.join(ends, ["_leaf", "_part"])
    running = F.sum("tokens").over(Window.partitionBy("_leaf", "_part").orderBy("_place"))
    cut = inside.withColumn("_running", running).where("_running > _rest").groupBy("_leaf").agg(F.min("_place").alias("_cut"))
    limits = materialize(leaves.join(cut, "_leaf", "left"), "leaf-limits")

    taken = join_groups(rows, limits, "_leaf", "_rows")
    copies = F.col("_full") + (F.col("_place") < F.coalesce("_cut", F.lit(0))).cast("int")
    return taken.withColumn("copies", copies.cast("int")).where("copies > 0").select("_row", *names, "tokens", "budget", "copies")
