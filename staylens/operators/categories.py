"""Relabelling of rare categories.

A value with at least a given share of the rows has at most 1 / share others beside it, so the values to keep are a
short list, and the rows are relabelled where they are read, without a join.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_rare(df: DataFrame, column: str, min_share: float, label: str) -> DataFrame:
    """Replace values seen in fewer than ``min_share`` x (all rows) rows by ``label``; nulls stay null.

    Counts are per exact value; a count equal to the limit is kept.  The limit
    is compared exactly (as a decimal), so 0.02 x 18,550 rows is 371, not
    371.00000000000006.
    """
    if min_share <= 0:
        return df
    limit = math.ceil(Decimal(str(min_share)) * df.count())
    frequent = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= limit)
    kept = [r[0] for r in frequent.select(column).collect()]
    return df.withColumn(column, F.when(F.col(column).isin(kept) | F.col(column).isNull(), F.col(column)).otherwise(F.lit(label)))
