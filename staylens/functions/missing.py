"""Missing-value rules for raw text.

Raw files mark missing values with text that a CSV reader in pandas turns into
NaN.  Spark keeps such text as it is, so the jobs normalise it explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that count as missing (exact match, no trimming).
MISSING_MARKERS = ("", "N/A", "n/a", "NA", "NaN", "nan", "null", "NULL", "None")


def is_missing(col: Column | str, is_text: bool = True) -> Column:
    """True when the value is null or, for text, exactly one of the missing markers."""
    c = F.col(col) if isinstance(col, str) else col
    if not is_text:
        return c.isNull()
    return c.isNull() | c.isin(*MISSING_MARKERS)


def null_if_missing(col: Column | str) -> Column:
    """The text value, or null when it is missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*MISSING_MARKERS), c)
