"""Exact quantiles with linear interpolation, outlier fences and fence filters.

Quantiles use ``percentile``: the value at position p*(n-1) of the ascending
values, interpolated between neighbours (for 1, 2, 3, 4 the first quartile is
1.75).  Its aggregation buffer holds a count per distinct value and merges
map-side, so memory follows the number of distinct values (prices, counts and
scores have few), not the number of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantiles(c: Column, probs: list[float], weight: Column | None = None) -> Column:
    """Array of exact interpolated quantiles of ``c`` (as double), optionally weighted by a row count."""
    value = c.cast("double")
    if weight is None:
        return F.percentile(value, F.array(*[F.lit(p) for p in probs]))
    return F.percentile(value, F.array(*[F.lit(p) for p in probs]), weight)


@dataclass(frozen=True)
class Fences:
    column: str
    n: int
    q1: float | None
    q3: float | None
    k: float = 1.5

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.k * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.k * self.iqr


def fit_fences(df: DataFrame, column: str, k: float = 1.5) -> tuple[Fences, int]:
    """Fences of one column and the number of input rows, from one aggregate."""
    counts: dict = {}
    q = column_quantiles(df, [column], [0.25, 0.75], counts=counts)[column]
    return Fences(column, counts[column], q[0], q[1], k), counts["_rows"]


def within(c: Column, lower: float | None, upper: float | None) -> Column:
    """lower <= c <= upper, compared as doubles; null values and missing fences keep nothing."""
    if lower is None or upper is None:
        return F.lit(False)
    v = c.cast("double")
    return (v >= F.lit(float(lower))) & (v <= F.lit(float(upper)))


def fence_columns(column: str, q: Column, k: float) -> list[Column]:
    """q1, q3, iqr, lower, upper columns from a two-element quantile array column."""
    q1, q3 = q[0], q[1]
    iqr = q3 - q1
    return [q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"), (q1 - F.lit(k) * iqr).alias("lower"),
            (q3 + F.lit(k) * iqr).alias("upper")]


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float], counts: dict | None = None,
                     accuracy: int = 10_000, most_inside: int = 1_000_000) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column over its non-null values, as numbers on the driver.

    A sketch first brackets each quantile between two values.  Everything outside the bracket is then moved to an
    infinity, which changes no rank inside, so ``percentile`` gives the exact value and only holds what lies inside.
    Where that may be more than ``most_inside`` values, a sketch of the bracket's own values narrows it first.  All
    columns share each pass, and nothing is sorted or shuffled but the small buffers.

    ``counts``, when given, receives each column's non-null count and the row count (``_rows``).
    """
    if not columns:
        return {}
    values = {c: F.col(f"`{c}`").cast("double") for c in columns}
    first = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(v).alias(c) for c, v in values.items()]).first()
    sizes = {c: first[c] for c in columns}
    if counts is not None:
        counts.update(sizes, _rows=first["_rows"])

    open_, found = {(c, p): (-math.inf, math.inf) for c in columns for p in probs if sizes[c]}, {}
    ranks = {(c, p): (p * (sizes[c] - 1), sizes[c]) for c, p in open_}  # the place inside the bracket, and its values
    margin, repeated = 3 / accuracy, set()
    while open_:
        # narrow each bracket by a sketch of the values in it
        asked = {t: [max(0.0, (rank - 1) / n - margin), min(1.0, (rank + 2) / n + margin)] for t, (rank, n) in ranks.items() if t in open_}
        together: dict[tuple, list] = {}
        for t, bracket in open_.items():
            together.setdefault((t[0], bracket), []).append(t)
        sketches = [F.percentile_approx(F.when(values[c].between(*bracket), values[c]) if bracket != (-math.inf, math.inf) else values[c],
                                        [q for t in targets for q in asked[t]], accuracy) for (c, bracket), targets in together.items()]
        for targets, ends in zip(together.values(), _one_row(df, sketches)):
            for t, low, high in zip(targets, ends[::2], ends[1::2]):
                # a sketch needn't return the very first or last value
                open_[t] = (low if asked[t][0] > 0 else open_[t][0], high if asked[t][1] < 1 else open_[t][1])
                if low == high and math.isfinite(sum(open_[t])):
                    found[t] = low
        open_ = {t: bracket for t, bracket in open_.items() if t not in found}

        share = {t: asked[t][1] - asked[t][0] + 2 * margin for t in open_}  # of the values so far, at most
        wide = [t for t in open_ if t not in repeated and share[t] * ranks[t][1] > most_inside and open_[t][0] < open_[t][1]]
        exact = [t for t in open_ if t not in wide]
        clamped = [F.when(values[c] < open_[c, p][0], -math.inf).when(values[c] > open_[c, p][1], math.inf).otherwise(values[c]) for c, p in exact]
        below = [F.count_if(values[c] < open_[c, p][0]) for c, p in wide]
        within = [F.count_if(values[c].between(*open_[c, p])) for c, p in wide]
        results = _one_row(df, [F.percentile(v, p) for v, (_, p) in zip(clamped, exact)] + below + within)
        for t, value in zip(exact, results):
            if math.isfinite(value) or open_[t] == (-math.inf, math.inf):
                found[t] = value
                del open_[t]
            else:  # the sketch was off by more than its margin
                open_[t], ranks[t] = (-math.inf, math.inf), (t[1] * (sizes[t[0]] - 1), sizes[t[0]])
        for t, before, n in zip(wide, results[len(exact):], results[len(exact) + len(wide):]):
            if n > 0.9 * ranks[t][1]:  # a few values fill the bracket
                repeated.add(t)
            ranks[t] = (t[1] * (sizes[t[0]] - 1) - before, n)
        margin = margin if wide else 10 * margin
    return {c: [found.get((c, p)) for p in probs] for c in columns}


def _one_row(df: DataFrame, aggregates: list[Column]) -> list:
    return list(df.agg(*(a.alias(f"_{i}") for i, a in enumerate(aggregates))).first()) if aggregates else []
