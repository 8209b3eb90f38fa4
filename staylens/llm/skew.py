"""Joining rows to their group when one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner",
                hot_share: float = 0.001, salts: int = 64) -> DataFrame:
    """``rows`` joined on ``key`` with ``groups``, which has one row per key and its number of rows in ``size``.

    Keys with over ``hot_share`` of all rows (so at most ``1 / hot_share`` keys) are dealt over ``salts`` parts: their
    rows at random by content, their group row to each part.  ``groups`` is read twice, so pass a stored table.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    hot = [r[0] for r in groups.where(F.col(size) > F.lit(hot_share) * total).select(key).collect()]
    if not hot:
        return rows.join(groups, key, how)
    is_hot = F.col(key).isin(hot)
    salt = F.pmod(F.xxhash64(*(c for c, kind in rows.dtypes if "map<" not in kind)), F.lit(salts)).cast("int")
    rows = rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    groups = groups.withColumn("_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return rows.join(groups, [key, "_salt"], how).drop("_salt")
