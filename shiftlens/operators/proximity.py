"""Joins of rows that lie close to each other: points on the Earth, and spans of time.

Both file one side in cells and look only into the cells that can hold a match, so
neither compares every row with every other. Every pair is found in one cell only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.dates import epoch_micros, floor_div
from shiftlens.functions.geo import METRES_TO_MILES, SPHERE_RADIUS_M, sphere_miles

ROUNDING = 1e-9  # share by which cells reach further than asked, for rounding
HOUR = 3_600_000_000  # in microseconds
SHORTEST_SLOT = 8 * HOUR
SLOT_GROWTH = 8
SLOT_SIZES = 9  # the longest are over 15,000 years


def points_within(points: DataFrame, key: str, lat: str, lon: str, miles: float) -> DataFrame:
    """Ordered pairs of points at most ``miles`` apart along a great circle: ``key``,
    ``other_key`` and ``dist_mi``. Each point is also paired with itself.

    Points are filed by bands of latitude as high as the distance, each cut into cells
    about as wide; there are fewer of them towards the poles. Each point looks into its
    own band and the two beside it, at the cells within reach, also across the date line.
    Latitudes and longitudes must be numbers in their ranges."""
    angle = miles / METRES_TO_MILES / SPHERE_RADIUS_M * (1 + ROUNDING)
    height = math.degrees(angle)
    band = F.floor((F.col(lat) + 90) / height)

    def cells_in(of_band: Column) -> Column:
        poleward = F.greatest(F.abs(of_band * height - 90), F.abs((of_band + 1) * height - 90))
        return F.greatest(F.lit(1), F.floor(360 * F.cos(F.radians(F.least(poleward, F.lit(90.0)))) / height))

    def cell(of_lon: Column, cells: Column) -> Column:
        return F.floor((of_lon + 180) / 360 * cells)

    reach = F.when(F.abs(lat) + height < 90, F.degrees(F.asin(F.least(F.lit(1.0), math.sin(angle) / F.cos(F.radians(lat)))))
                   * (1 + ROUNDING) + ROUNDING).otherwise(180.0)

    def looked_at(offset: Column) -> Column:
        cells = cells_in(band + offset)
        touched = F.sequence(cell(F.col(lon) - reach, cells), cell(F.col(lon) + reach, cells))
        return F.transform(F.array_distinct(F.transform(touched, lambda c: F.pmod(c, cells))),
                           lambda c: F.struct((band + offset).alias("band"), c.alias("cell")))

    own = F.struct(band.alias("band"), F.pmod(cell(F.col(lon), cells_in(band)), cells_in(band)).alias("cell"))
    filed = points.select(F.col(key).alias("other_key"), F.col(lat).alias("lat_b"), F.col(lon).alias("lon_b"), own.alias("place"))
    places = F.flatten(F.transform(F.array(*map(F.lit, (-1, 0, 1))), looked_at))
    looking = points.select(F.col(key).alias("key"), F.col(lat).alias("lat_a"), F.col(lon).alias("lon_a"), F.explode(places).alias("place"))
    apart = sphere_miles("lat_a", "lon_a", "lat_b", "lon_b")
    return looking.join(filed, "place").select("key", "other_key", apart.alias("dist_mi")).where(F.col("dist_mi") <= miles)


def overlapping_pairs(spans: DataFrame, by: str, key: str, start: str, end: str) -> DataFrame:
    """Pairs of spans of the same ``by`` that share some time: ``by``, ``first_key`` (the span
    that starts earlier, of equal starts the lower key), ``second_key``, and the ``overlap_start``
    and ``overlap_end`` of the shared time.

    Spans that only touch don't overlap; spans with a null or no length pair with nothing.
    Time is cut into slots of several sizes. A span is filed in the slots of the first size
    that isn't shorter than itself, which are two at most, and looks for others in slots of
    that size and of every larger one in use. A pair counts only in the slot in which its
    overlap starts. So a long span costs no more than a short one, and a key with very many
    spans is spread over its slots."""
    rows = spans.where(F.col(by).isNotNull() & F.col(key).isNotNull() & (F.col(end) > F.col(start))).select(
        F.col(by).alias("by"), F.struct(F.col(start).alias("start"), F.col(key).alias("key"), F.col(end).alias("end")).alias("span"))
    starts, ends = epoch_micros("span.start"), epoch_micros("span.end")
    slots = [SHORTEST_SLOT * SLOT_GROWTH**k for k in range(SLOT_SIZES)]
    size = F.coalesce(*[F.when(ends - starts <= slot, k) for k, slot in enumerate(slots)], F.lit(SLOT_SIZES - 1))
    rows = rows.withColumn("size", size)
    in_use = sorted(r["size"] for r in rows.select("size").distinct().collect())

    def slots_of(k: int) -> Column:
        touched = F.sequence(floor_div(starts, slots[k]), floor_div(ends - 1, slots[k]))
        return F.transform(touched, lambda n: F.struct(F.lit(k).alias("size"), n.alias("number")))

    def filed(sizes_from, name: str) -> DataFrame:
        lists = [F.when(sizes_from(k), slots_of(k)).otherwise(F.array()) for k in in_use]
        return rows.select("by", F.col("span").alias(name), F.col("size").alias(f"{name}_size"),
                           F.explode(F.flatten(F.array(*lists)) if lists else slots_of(0)).alias("slot"))

    looking, found = filed(lambda k: F.col("size") <= k, "a"), filed(lambda k: F.col("size") == k, "b")
    later = F.greatest("a.start", "b.start")
    slot_size = F.coalesce(*[F.when(F.col("slot.size") == k, F.lit(slots[k])) for k in range(SLOT_SIZES)])
    micros = epoch_micros(later)
    once = ((F.col("a.key") != F.col("b.key")) & (F.col("a.start") < F.col("b.end")) & (F.col("b.start") < F.col("a.end"))
            & ((F.col("a_size") < F.col("b_size")) | (F.col("a") < F.col("b")))
            & (micros - F.pmod(micros, slot_size) == F.col("slot.number") * slot_size))
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return looking.join(found, ["by", "slot"]).where(once).select(
        F.col("by").alias(by), first["key"].alias("first_key"), second["key"].alias("second_key"),
        later.alias("overlap_start"), F.least("a.end", "b.end").alias("overlap_end"))
