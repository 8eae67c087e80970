"""Exact distinct counts over sliding days from stored bitmaps.

A day's members are kept as bitmaps, one for every 32,768 consecutive ids. Bitmaps of
different days or deliveries are merged by a logical or, so a count over many days
never goes back to the events. Ids should lie close together, as those of a table do:
each lone id takes a bitmap of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITMAPS = "bucket long, bits binary, day date"


def daily_bitmaps(df: DataFrame, day: str, member: str) -> DataFrame:
    """``bucket``, ``bits`` and ``day`` of the distinct members of each day."""
    rows = df.where(F.col(day).isNotNull() & F.col(member).isNotNull())
    return rows.groupBy(F.bitmap_bucket_number(member).alias("bucket"), F.col(day).alias("day")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(member)).alias("bits")).select("bucket", "bits", "day")


def rolling_distinct(bitmaps: DataFrame, spans: dict[str, int], first_day: dt.date | None = None) -> DataFrame:
    """For each day from the first to the last with members, or from ``first_day``: the exact
    number of distinct members in the ``n`` days that end with it, for each (name, n) of ``spans``.

    Given ``first_day``, only the days that its row needs are read."""
    if first_day is not None:
        bitmaps = bitmaps.where(F.col("day") > F.lit(first_day - dt.timedelta(days=max(spans.values()))))
    # Every bucket gets a row for every day, since its members still count on days without them.
    ends = bitmaps.agg(F.min("day"), F.max("day")).first()
    all_days = F.sequence(*[F.lit(day).cast("date") for day in ends])
    spine = bitmaps.select("bucket").distinct().select("bucket", F.lit(None).cast("binary").alias("bits"), F.explode(all_days).alias("day"))
    rows = bitmaps.select("bucket", "bits", "day").unionByName(spine).groupBy("bucket", "day").agg(F.bitmap_or_agg("bits").alias("bits"))
    in_order = Window.partitionBy("bucket").orderBy(F.unix_date("day"))
    counts = rows.select("day", *[F.bitmap_count(F.bitmap_or_agg("bits").over(in_order.rangeBetween(1 - n, 0))).alias(name)
                                  for name, n in spans.items()])
    found = counts.groupBy("day").agg(*[F.sum(name).cast("long").alias(name) for name in spans])
    return found if first_day is None else found.where(F.col("day") >= F.lit(first_day))
