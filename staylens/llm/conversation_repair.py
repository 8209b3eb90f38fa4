"""Repair of a conversation's structure by the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant turns in pairs.  Turns can be
kept, given another role, deleted, or inserted without text.  Blank turns and repeats have to go; turns that break off
cost extra while they stay.  Of all cheapest edits those with the alphabetically first initials win.

The edits are found as a lightest derivation.  An item says which roles are missing after the first turns; an edit turns
items into further ones at a cost.  Weights are pairs (cost, initials of the edits so far), and no edit makes a weight
smaller, so the lightest item on the agenda is final when it is taken, and the search ends with the goal.  A long
conversation is read in blocks: each block derives how it leads from any state to any other, and the conversation derives
its goal from these.  Texts stay where they are; only a letter or two for each turn take part.

Odd input: a null role is a role of its own that has to change; null text is blank; rows that repeat a turn follow each
other by role and text; a conversation without rows has no result; extra columns are left out; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.text import WHITE
from staylens.llm.turns import in_order
from staylens.session import materialize

RELABEL, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
#: What follows in each state, by the role's initial: at the start, after a system turn, a user turn, an assistant turn.
FOLLOWS = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
COMPLETE = ("start", "assistant")
NEIGHBOURS = ("su", "ua", "au")

Rule = Callable[[tuple], Iterable[tuple[tuple, int, str, tuple]]]


def lightest(start: tuple, rule: Rule, goal: tuple | None = None) -> dict[tuple, tuple[int, str, tuple]]:
    """The weight of every item that can be derived from ``start``, lightest first, until ``goal`` is final.

    ``rule`` gives an item's successors, each with the cost, initials and notes that the step adds."""
    agenda, final = [(0, "", (), start)], {}
    while agenda and goal not in final:
        cost, initials, notes, item = heappop(agenda)
        if item not in final:
            final[item] = (cost, initials, notes)
            for following, more, letters, noted in rule(item):
                if following not in final:
                    heappush(agenda, (cost + more, initials + letters, notes + noted, following))
    return final


@lru_cache(maxsize=50_000)
def block_paths(marks: str) -> tuple[tuple[str, str, int, str, str], ...]:
    """How a block of turns leads from state to state: (from, to, cost, edits, roles).

    ``marks`` has two letters for each turn: its role's initial and its fault.  ``roles`` has one for each edit: the role's
    new initial, or ``-``."""

    def edits(item: tuple) -> Iterator[tuple[tuple, int, str, tuple]]:
        at, state = item
        for initial, role in FOLLOWS[state].items():
            if initial != "s":
                yield (at, role), INSERT, "I", (initial,)
        if at < len(marks):
            role, fault = marks[at], marks[at + 1]
            yield (at + 2, state), DELETE, "D", ("-",)
            if fault in "-t":
                extra = BROKEN_OFF * (fault == "t")
                for initial, following in FOLLOWS[state].items():
                    if initial == role:
                        yield (at + 2, following), extra, "K", ("-",)
                    elif initial != "s":
                        yield (at + 2, following), RELABEL + extra, "R", (initial,)

    return tuple((state, end, cost, initials, "".join(notes)) for state in FOLLOWS
                 for (at, end), (cost, initials, notes) in lightest((0, state), edits).items() if at == len(marks))


def best_path(blocks: list[tuple]) -> tuple[int, list[tuple[str, str]]]:
    """The cost of a conversation's cheapest repair, and each block's edits and roles."""
    goal = (len(blocks) + 1, "sound")

    def through(item: tuple) -> Iterator[tuple[tuple, int, str, tuple]]:
        if item[0] < len(blocks):
            for start, end, cost, initials, roles in blocks[item[0]]:
                if start == item[1]:
                    yield (item[0] + 1, end), cost, initials, ((initials, roles),)
        elif item[1] in COMPLETE:
            yield goal, 0, "", ()

    cost, _, steps = lightest((0, "start"), through, goal)[goal]
    return cost, list(steps)


def mark_turns(placed: DataFrame) -> DataFrame:
    """``conv_id``, ``block``, ``place``, ``role`` and first ``fault`` of turns in order: ``b`` for blank, ``d`` for a
    duplicate of an earlier turn, ``t`` for truncated, ``-`` for none."""
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    end = F.substring(F.rtrim(F.col("text"), F.lit(WHITE)), -1, 1)
    turns = placed.select("conv_id", "block", "place", "role", end.alias("end")).join(first, "place", "left")
    fault = F.when(F.col("end") == "", "b").when(F.col("first").isNull(), "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    return turns.select("conv_id", "block", "place", "role", fault.alias("fault"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row for each conversation, and the repaired turns.

    The report has ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that can't follow each other), ``cost``
    and ``audit`` (the initials of Keep, Rerole, Delete and Insert).  Repaired turns have ``conv_id``, ``block``, ``at``
    (their order), ``edit``, ``role`` and ``text``."""
    space = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    placed = in_order(rows.withColumn("digest", F.unhex(F.md5("text"))), tie="digest")
    marked = mark_turns(placed)
    initial = F.substring("role", 1, 1)
    mark = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), "fault")
    marks = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", mark.alias("mark")))), lambda t: t["mark"]), "")
    blocks = marked.groupBy("conv_id", "block").agg(F.min("place").alias("first"), marks.alias("marks"))

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string()), ("roles", pa.string())]))
        names = ("start", "end", "cost", "edits", "roles")
        for batch in batches:
            marks = batch["marks"].to_pylist()
            illegal = [sum(m[i] + m[i + 2] not in NEIGHBOURS for i in range(0, len(m) - 2, 2)) for m in marks]
            counts = {name: pa.array([m[1::2].count(letter) for m in marks], pa.int64()) for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))}
            paths = [[dict(zip(names, path)) for path in block_paths(m)] for m in marks]
            ends = pa.array([m[0] + m[-2] for m in marks])
            yield pa.record_batch({**{c: batch[c] for c in ("conv_id", "block", "first")}, "ends": ends, "illegal": pa.array(illegal, pa.int64()), **counts, "paths": pa.array(paths, kind)})

    derived = blocks.mapInArrow(derive, "conv_id long, block long, first long, ends string, illegal long, blank long, duplicate long, truncated long, "
                                "paths array<struct<start string, end string, cost long, edits string, roles string>>")
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    whole = derived.groupBy("conv_id").agg(*sums, F.array_sort(F.collect_list(F.struct("block", "first", "ends", "paths"))).alias("blocks"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("block", pa.int64()), ("first", pa.int64()), ("edits", pa.string()), ("roles", pa.string())]))
        for batch in batches:
            costs, chosen, borders = [], [], []
            for blocks in batch["blocks"].to_pylist():
                cost, steps = best_path([[tuple(path.values()) for path in b["paths"]] for b in blocks])
                costs.append(cost)
                chosen.append([{"block": b["block"], "first": b["first"], "edits": e, "roles": r} for b, (e, r) in zip(blocks, steps)])
                borders.append(sum(a["ends"][1] + b["ends"][0] not in NEIGHBOURS for a, b in zip(blocks, blocks[1:])))
            yield pa.record_batch({**{c: batch[c] for c in ("conv_id", "blank", "duplicate", "truncated", "illegal")}, "borders": pa.array(borders, pa.int64()),
                                   "cost": pa.array(costs, pa.int64()), "steps": pa.array(chosen, kind)})

    repaired = materialize(whole.mapInArrow(choose, "conv_id long, blank long, duplicate long, truncated long, illegal long, borders long, cost long, "
                                            "steps array<struct<block long, first long, edits string, roles string>>"), "repairs")
    report = repaired.select("conv_id", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("borders")).alias("illegal"), "cost",
                             F.array_join("steps.edits", "").alias("audit"))
    return report, _apply(placed, repaired.select("conv_id", F.explode("steps").alias("step")).select("conv_id", "step.*"))


def _apply(placed: DataFrame, steps: DataFrame) -> DataFrame:
    edits = steps.select("conv_id", "block", "first", "edits", "roles", F.posexplode(F.split("edits", "")).alias("at", "edit")).where("edit not in ('', 'D')")
    read = F.length(F.translate(F.substring("edits", F.lit(1), F.col("at") + 1), "I", ""))  # turns of the block used so far
    edits = edits.select("conv_id", "block", "at", "edit", F.substring("roles", F.col("at") + 1, F.lit(1)).alias("to"),
                         F.when(F.col("edit") != "I", F.col("first") + read - 1).alias("place"))
    kept = edits.where("edit != 'I'").join(placed.select("place", "role", "text"), "place").drop("place")
    new = edits.where("edit = 'I'").drop("place").withColumns({"role": F.lit(""), "text": F.lit("")})
    role = F.when(F.col("to") == "u", "user").when(F.col("to") == "a", "assistant").otherwise(F.col("role"))
    return kept.unionByName(new).select("conv_id", "block", "at", "edit", role.alias("role"), "text")
