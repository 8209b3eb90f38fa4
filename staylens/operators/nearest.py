"""Exact nearest neighbours on the globe, within groups of any size.

Sorted by a code that interleaves the bits of their three coordinates, points that follow each other are mostly close.
The distances to those just before and after a point bound how far its ``k`` nearest can be, whichever points these are.
So the search covers little more than the circle that holds the answer, be it in a tower or on a lonely hill.

Points lie in cubic cells whose side doubles from level to level, from 8 m until one cell holds the Earth.  Each point
searches the level on which its circle touches two cells along an axis at most, and needs a single join on cells.

Numbering and joins use keys with few rows each, whatever the size of a group.  Of points in one place only the
``k`` + 1 with the smallest ids can be anybody's neighbours, so an apartment tower costs no more than a house.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.numbering import dense_number
from staylens.session import materialize

EARTH_RADIUS = 6_371_000
CELL = 8  # metres
LEVELS = 21

#: Shifts and masks that put two zero bits before each of the 21 low bits of a number.
SPREAD = [(32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)]


def _spread(cell: Column) -> Column:
    for shift, mask in SPREAD:
        cell = cell.bitwiseOR(F.shiftleft(cell, shift)).bitwiseAND(F.lit(mask))
    return cell


def _metres(chord: Column) -> Column:
    """Great-circle distance in whole metres of points with this straight distance."""
    return F.round(2 * EARTH_RADIUS * F.asin(F.least(chord / (2 * EARTH_RADIUS), F.lit(1.0)))).cast("long")


def nearest(points: DataFrame, k: int, group: list[str]) -> DataFrame:
    """The ``k`` nearest other points of each point's group: ``id``, ``other`` and ``metres`` (whole).

    ``points`` has ``id`` (unique), ``latitude``, ``longitude`` and the ``group`` columns, all non-null.  Ties go to the
    smaller id; a point whose group has fewer others gets them all."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = points.select("id", *group, *((EARTH_RADIUS * (c + 1)).alias(axis) for axis, c in place.items()))
    cells = [F.floor(F.col(axis) / CELL) for axis in place]
    code = _spread(cells[0]).bitwiseOR(F.shiftleft(_spread(cells[1]), 1)).bitwiseOR(F.shiftleft(_spread(cells[2]), 2))
    ordered = materialize(dense_number(placed.withColumn("code", code), [*group, "code", "id"], "n"), "ordered-points")

    seekers = materialize(_with_reach(ordered, k, group, list(place)), "seekers")
    around = _cells_around(seekers, list(place))
    levels = [r[0] for r in seekers.select("level").distinct().collect()]  # 22 at most
    first = Window.partitionBy(*group, "x", "y", "z").orderBy("id")
    targets = ordered.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= k + 1)
    targets = targets.withColumn("level", F.explode(F.array(*map(F.lit, levels)) if levels else F.array().cast("array<int>")))
    own = [F.floor(F.col(axis) / (CELL * F.pow(2.0, "level"))).alias(f"cell_{axis}") for axis in place]
    targets = targets.select(F.col("id").alias("other"), *group, "level", *own, *(F.col(axis).alias(f"_{axis}") for axis in place))

    chord = F.sqrt(sum((F.col(axis) - F.col(f"_{axis}")) ** 2 for axis in place))
    pairs = around.join(targets, [*group, "level", *(f"cell_{axis}" for axis in place)]).where(F.col("id") != F.col("other"))
    pairs = pairs.withColumn("chord", chord).where((F.col("chord") <= F.col("reach")) | (F.col("level") == LEVELS))
    pairs = pairs.select("id", "other", _metres(F.col("chord")).alias("metres"))
    closest = Window.partitionBy("id").orderBy("metres", "other")
    return pairs.withColumn("_rank", F.row_number().over(closest)).where(F.col("_rank") <= k).drop("_rank")


def _with_reach(ordered: DataFrame, k: int, group: list[str], axes: list[str]) -> DataFrame:
    """Adds ``reach``, the distance within which a point has ``k`` others of its group, and the ``level`` to search.

    Neighbours in order are looked up in blocks of consecutive numbers.  A second set of blocks, half a block on, serves
    points that the border of a block or group cuts off, so only points of groups with fewer others have no reach."""
    half = 16 * (k + 1)
    for blocks, shift in (("_near", 0), ("_near_shifted", half)):
        block = F.floor((F.col("n") + shift) / (2 * half))
        run = Window.partitionBy(*group, block).orderBy("n").rowsBetween(-k, k)
        distances = F.transform(F.collect_list(F.struct(*axes)).over(run), lambda p: sum((p[a] - F.col(a)) ** 2 for a in axes))
        ordered = ordered.withColumn(blocks, F.sqrt(F.get(F.array_sort(distances), F.lit(k))))  # the first is the point itself
    reach = F.least("_near", "_near_shifted") + 1  # whole metres decide, so a tie can be a little farther
    level = F.ceil(F.log2(2 * reach / CELL)).cast("int")
    level = F.when(reach.isNull(), LEVELS).otherwise(F.least(F.greatest(level, F.lit(0)), F.lit(LEVELS)))
    return ordered.withColumns({"reach": reach, "level": level}).drop("_near", "_near_shifted")


def _cells_around(seekers: DataFrame, axes: list[str]) -> DataFrame:
    """A row for each cell within ``reach`` of a point, on its ``level``, that the Earth's surface can run through."""
    side = CELL * F.pow(2.0, "level")
    for axis in axes:
        steps = F.sequence(F.floor((F.col(axis) - F.col("reach")) / side), F.floor((F.col(axis) + F.col("reach")) / side))
        whole = F.col("level") == LEVELS
        seekers = seekers.withColumn(f"cell_{axis}", F.explode(F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(steps)))
    centre = F.sqrt(sum(((F.col(f"cell_{axis}") + 0.5) * side - EARTH_RADIUS) ** 2 for axis in axes))
    return seekers.where((F.abs(centre - EARTH_RADIUS) <= math.sqrt(3) / 2 * side + 1) | (F.col("level") == LEVELS))
