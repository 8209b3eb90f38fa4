"""Property key: the identity of a rental unit derived from its host, types and position.

The listing id is not kept in silver, so a property is the combination of
host id, room type, property type and coordinates rounded to five places.
Units of one host with the same types at one spot merge; a moved listing
splits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coordinate_text(c: Column, places: int = 5) -> Column:
    """Coordinate rounded half away from zero and written with exactly ``places`` decimals ('-22.90000').

    A double cast to decimal takes its shortest decimal form first, so the
    rounding sees the printed value, not the binary expansion.
    """
    return c.cast(f"decimal({places + 5},{places})").cast("string")


def property_key_text(host_id: Column, room_type: Column, property_type: Column,
                      latitude: Column, longitude: Column) -> Column:
    """'<host_id>_<room_type>_<property_type>_<lat>_<lon>'; null when any part is null (``concat`` semantics)."""
    sep = F.lit("_")
    return F.concat(host_id.cast("string"), sep, room_type, sep, property_type, sep,
                    coordinate_text(latitude), sep, coordinate_text(longitude))


def property_key() -> tuple[Column, Column]:
    """(key_text, key_md5) over the standard silver column names."""
    text = property_key_text(F.col("host_id"), F.col("room_type"), F.col("property_type"),
                             F.col("latitude"), F.col("longitude"))
    return text, F.md5(text)
