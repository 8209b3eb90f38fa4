"""Typed values from raw listing text: percents, money, flags, numbers, names and amenity counts.

Each function takes a text column that has already been through
``null_if_missing``.  Text that does not parse gives null instead of failing
the job (ANSI mode would otherwise raise on a bad cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.schemas import MONEY_TYPE


def _number(c: Column) -> Column:
    """Text as a double.  A plain cast also reads '3d', '90f', 'inf' and '0x1p3', so the last character must not be a letter,
    and none an x.  Text with two points, such as '9.0.0', is no number either; a cast would find out by a slow exception."""
    return F.when((F.substring(c, -1, 1) <= "9") & (F.substring_index(c, ".", 2) == c) & ~F.contains(c, F.lit("x")) & ~F.contains(c, F.lit("X")), c.try_cast("double"))


def parse_percent(c: Column) -> Column:
    """'95%' -> 95.0 (a percentage, not a fraction)."""
    return _number(F.translate(c, "%", ""))


def parse_money(c: Column, dtype: str = MONEY_TYPE) -> Column:
    """'$1,250.00' -> 1250.00 as an exact decimal."""
    return F.translate(c, "$,", "").try_cast(dtype)


def parse_flag(c: Column, unknown: bool | None = None) -> Column:
    """'t' -> true, 'f' -> false, anything else -> ``unknown`` (null by default)."""
    expr = F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))
    if unknown is not None:
        expr = expr.otherwise(F.lit(unknown))
    return expr


def parse_double(c: Column) -> Column:
    return _number(c)


def parse_int(c: Column) -> Column:
    """'3' and '3.0' -> 3; text with a fractional part or out of range -> null."""
    d = _number(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` only removes spaces)."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``initcap`` alone only starts words after spaces ('Ana-maria').  Applied to pieces that each start with a run of
    letters, it gives 'Ana-Maria' and "D'Ávila", for letters of any script.  The lambda also keeps Spark from fusing the
    parsing of all columns into a single method, which would be too long for the JVM to compile.
    """
    return F.array_join(F.transform(F.split(c, r"(?<=\P{L})(?=\p{L})"), F.initcap), "")


def clean_name(c: Column) -> Column:
    return title_case(strip_spaces(c))


def count_items(c: Column) -> Column:
    """Items of a '{a,"b c"}' list: one more than the number of commas, quotes ignored; '{}' counts 1."""
    return F.when(c.isNotNull(), F.size(F.split(c, ",")))


def parse_list(c: Column) -> Column:
    """The items of a '{a,"b, c"}' list: an item in double quotes may hold commas; outer white space and empty items go."""
    items = F.regexp_extract_all(F.regexp_replace(c, r"^\s*\{|\}\s*$", ""), F.lit(r'\s*"[^"]*"\s*|[^,]+'), F.lit(0))
    return F.array_remove(F.transform(items, lambda item: strip_spaces(F.btrim(strip_spaces(item), F.lit('"')))), "")
