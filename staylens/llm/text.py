"""Column expressions over whole texts that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE = "\t\n\x0b\x0c\r "


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null stays null.

    ``lower`` gives the same on pure ASCII and is much faster, so ``translate`` only sees the other texts.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_between(text: Column, separators: str) -> Column:
    """The runs of characters outside the regex class ``separators``, in order; an empty array for null or no word."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def white_words(text: Column) -> Column:
    """The words of ``text`` between ASCII white space; an empty array for null or no word."""
    return words_between(text, r"\x20\x09-\x0D")
