"""Latest row per key, picked with an aggregate rather than a window.

``max_by`` over a struct of the ordering columns combines map-side, so a key
with many rows ships one candidate per partition instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key_cols: list[str], order: list[Column], value_cols: list[str]) -> DataFrame:
    """One row per key: the ``value_cols`` of the row with the greatest ``order`` (compared left to right)."""
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order))
    return df.groupBy(*key_cols).agg(best.alias("_latest")).select(*key_cols, "_latest.*")
