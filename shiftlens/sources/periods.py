"""Daily states stored as what changed.

A table that is rebuilt every day mostly repeats itself. Here a day stores only the keys
whose values differ from the day before, or that are gone. The periods in which a key
kept its values follow from that, and with them the state of any stored day.

A change holds the key, ``valid_from``, ``present`` (false if the key is gone) and the
values. The rows added by one run lie in one folder, named by the last day that they cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.sources.sinks import current_version_path, folder_names, publish_version

ADDED = "added"


def start_changes(changes: DataFrame, table_dir: str, last_day: dt.date) -> None:
    """Begin a new version of the table with all changes up to ``last_day``."""
    publish_version(changes.withColumn(ADDED, F.lit(last_day)), table_dir, partition_by=ADDED)


def last_stored_day(spark: SparkSession, table_dir: str) -> dt.date | None:
    """The last day that changed anything, or to which the first load went; None for an empty table."""
    days = [name.removeprefix(f"{ADDED}=") for name in folder_names(spark, current_version_path(spark, table_dir))]
    return max((dt.date.fromisoformat(d) for d in days), default=None)


def _stored(spark: SparkSession, table_dir: str, like: DataFrame, keys: list[str]) -> tuple[str, DataFrame]:
    path = current_version_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    values = [f for f in like.schema.fields if f.name not in keys]
    schema = like.select(*keys, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("present"),
                         *[f.name for f in values], F.lit(None).cast("date").alias(ADDED)).schema
    return path, spark.read.schema(schema).parquet(path)


def changes_since(before: DataFrame, state: DataFrame, keys: list[str], day: dt.date) -> DataFrame:
    """What differs between the ``state`` of ``day`` and the latest of the changes ``before`` it."""
    values = [c for c in state.columns if c not in keys]
    held = F.struct("present", *values)
    latest = before.groupBy(*keys).agg(F.max_by(held, "valid_from").alias("__held")).where("__held.present")
    both = state.withColumn("__now", F.struct(F.lit(True).alias("present"), *values)).select(*keys, "__now").join(latest, keys, "full")
    return both.where(~F.col("__now").eqNullSafe(F.col("__held"))).select(
        *keys, F.lit(day).alias("valid_from"), F.col("__now").isNotNull().alias("present"),
        *[F.col("__now")[c].alias(c) for c in values])


def add_day(state: DataFrame, table_dir: str, keys: list[str], day: dt.date) -> None:
    """Store the ``state`` of ``day``, which has one row per key, after the days stored so far.

    A day that is there already stays as it is, so a run can be repeated."""
    spark = state.sparkSession
    path, stored = _stored(spark, table_dir, state, keys)
    if day <= (last_stored_day(spark, table_dir) or dt.date.min):
        return
    new = changes_since(stored.drop(ADDED), state, keys, day)
    (new.withColumn(ADDED, F.lit(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(ADDED).parquet(path))


def as_periods(changes: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and unbroken run of days with equal values: the key, ``valid_from``,
    ``valid_to`` (the first day after the run, null if it lasts) and the values."""
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    rest = [c for c in changes.columns if c not in (*keys, "valid_from", "present", ADDED)]
    return changes.withColumn("valid_to", following).where("present").select(*keys, "valid_from", "valid_to", *rest)


def read_periods(table_dir: str, like: DataFrame, keys: list[str]) -> DataFrame:
    """The stored periods of a table whose states have the columns of ``like``."""
    return as_periods(_stored(like.sparkSession, table_dir, like, keys)[1], keys)


def state_on(periods: DataFrame, day: dt.date) -> DataFrame:
    """The state as it was stored for ``day``."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return periods.where(valid).drop("valid_from", "valid_to")
