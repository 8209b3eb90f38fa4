"""Fixed-size sampling without replacement, repeatable by seed whatever the partitioning.

Each row gets a 64-bit hash of (seed, key); the sample is the n rows with the
smallest hashes.  To keep the final top-n small, rows are first cut at a hash
threshold chosen so that more than n rows survive with overwhelming
probability; if fewer survive, the uncut order is used, so the result is
always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, seed: int = 0, key: str = "row_id") -> DataFrame:
    """Exactly min(n, rows) distinct rows, each equally likely, the same for the same seed and input."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    total = df.count()
    if total <= n:
        return df
    share = n / total * (1 + 8 / math.sqrt(max(n, 1))) + 64 / total
    if share < 1:
        cutoff = int(-(2 ** 63) + share * (2 ** 64))
        candidates = df.where(h < F.lit(cutoff))
        if candidates.count() >= n:
            return candidates.orderBy(h, F.col(key)).limit(n)
    return df.orderBy(h, F.col(key)).limit(n)
