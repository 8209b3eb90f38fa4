"""Dense surrogate keys 1..n in a given order, without funnelling a table through one task.

``row_number()`` over a window with no partition moves every row into one partition.  Instead, the rows are
range-partitioned on the order columns (Spark samples the keys to balance the ranges) and sorted inside each range.
Writing them once to the checkpoint folder pins their positions, and the size of all earlier ranges is added as an
offset.  Only one number per range reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_number(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order_cols`` ascending.

    The order must be total (unique keys) for the numbers to be repeatable.
    """
    placed = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    placed = materialize(placed.withColumn("_pos", F.monotonically_increasing_id()), "numbering")
    placed = placed.withColumn("_range", F.shiftright("_pos", _LOCAL_BITS))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).orderBy("_range").collect()
    before = accumulate((r["n"] for r in sizes), initial=0)
    offsets = df.sparkSession.createDataFrame([(r["_range"], b) for r, b in zip(sizes, before)], "_range long, _before long")
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (placed.join(F.broadcast(offsets), "_range")  # one row for each range, so as many as shuffle partitions
            .select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_before") + local + 1).alias(name)))


def rank_within(df: DataFrame, group: list[str], order_cols: list[str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... inside each ``group``, following ``order_cols`` ascending.

    A window would sort a whole group in one task.  Here the table is numbered as one, and each group's first number taken
    off, so a group may hold nearly all rows."""
    numbered = dense_number(df, [*group, *order_cols], name)
    before = numbered.groupBy(*group).agg((F.min(name) - 1).alias("_before"))
    return numbered.join(before, group).withColumn(name, F.col(name) - F.col("_before")).drop("_before")
