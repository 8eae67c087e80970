"""Which zip areas lie next to each other, from where workers live and businesses stand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.geo import geocode_part
from shiftlens.operators.proximity import points_within


def zip_centres(workers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Mean latitude and longitude of the workers' homes and business places in each zip.
    Places without a five-digit zip or without usable coordinates don't count."""
    points = workers.select("zipcode", *[geocode_part("geocode", k).cast("double").alias(name) for k, name in ((1, "lat"), (2, "lon"))])
    points = points.unionByName(businesses.select(F.col("place_zipcode").alias("zipcode"), F.col("place_latitude").alias("lat"),
                                                  F.col("place_longitude").alias("lon")))
    usable = F.col("zipcode").rlike("^[0-9]{5}\\z") & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return points.where(usable).groupBy("zipcode").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def zip_links(workers: DataFrame, businesses: DataFrame, miles: float) -> DataFrame:
    """Ordered pairs of zips whose centres lie at most ``miles`` apart; each zip is linked to itself."""
    near = points_within(zip_centres(workers, businesses), "zipcode", "lat", "lon", miles)
    return near.select(F.col("key").alias("zipcode"), F.col("other_key").alias("zipcode_5mi"), "dist_mi")
