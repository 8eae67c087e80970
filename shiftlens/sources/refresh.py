"""Keeping a stored copy of a changing table up to date, one calendar period at a time.

Each period of the copy has a fingerprint: its number of rows and two sums of their hashes,
which don't depend on the order of the rows but change with any value and with repeats.
Only periods whose fingerprint differs from that of the source are written again, each time
into new folders. A small published list names the folder of every period, so readers see
the copy before a refresh or after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.dates import period_start
from shiftlens.session import new_run_token
from shiftlens.sources.sinks import current_version_path, publish_version

PRINT = ("rows", "sum_a", "sum_b")
LISTED = "period date, rows long, sum_a decimal(38,0), sum_b decimal(38,0), folder string"
NO_PERIOD = "none"  # name of the folder for rows without a time


def fingerprints(df: DataFrame, period: str) -> DataFrame:
    """``period`` with its rows and hash sums over all other columns."""
    columns = [F.col(f"`{c}`") for c in df.columns if c != period]
    empty = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])  # hashes skip nulls
    code = F.xxhash64(*columns, empty)
    return df.select(period, code.alias("code")).groupBy(period).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("code").cast("decimal(20,0)")).cast("decimal(38,0)").alias("sum_a"),
        F.sum(F.xxhash64("code", F.lit(1)).cast("decimal(20,0)")).cast("decimal(38,0)").alias("sum_b"))


def _listed(spark: SparkSession, table_dir: str) -> dict[dt.date | None, tuple]:
    """The stored periods; there are as many as the calendar has between the first and the last row."""
    path = current_version_path(spark, table_dir)
    return {r["period"]: r for r in spark.read.schema(LISTED).parquet(path).collect()} if path else {}


def refresh(df: DataFrame, table_dir: str, ts: str, part: str = "month", full_refresh: bool = False) -> DataFrame:
    """Make the copy under ``table_dir`` hold exactly the rows of ``df``, by the ``part`` (day,
    week, month, quarter or year) of ``ts`` in which they lie.

    Returns ``period`` (its first day), ``rows_before``, ``rows_after`` and ``reloaded``, whether
    it was written again, for every period in the copy or in ``df``. ``full_refresh`` starts
    from an empty copy. Rows without a time form a period of their own."""
    spark = df.sparkSession
    rows = df.withColumn("__period", period_start(ts, part))
    before = {} if full_refresh else _listed(spark, table_dir)
    after = {r["__period"]: r for r in fingerprints(rows, "__period").collect()}
    changed = [p for p in after if p not in before or any(before[p][c] != after[p][c] for c in PRINT)]
    folder = f"{table_dir.rstrip('/')}/rows-{new_run_token()}"
    if changed:
        name = F.coalesce(F.col("__period").cast("string"), F.lit(NO_PERIOD))
        rows.withColumn("__period", name).where(F.col("__period").isin([str(p or NO_PERIOD) for p in changed])).write.partitionBy(
            "__period").parquet(folder)
    if changed or full_refresh or before.keys() - after.keys():
        now = [(p, *(r[c] for c in PRINT), f"{folder}/__period={p or NO_PERIOD}" if p in changed else before[p]["folder"])
               for p, r in after.items()]
        publish_version(spark.createDataFrame(now, LISTED).coalesce(1), table_dir)
    report = [(p, *(side[p]["rows"] if p in side else 0 for side in (before, after)), p in changed or p not in after)
              for p in {**before, **after}]
    return spark.createDataFrame(report, "period date, rows_before long, rows_after long, reloaded boolean")


def read_refreshed(table_dir: str, like: DataFrame) -> DataFrame:
    """The stored copy of a table with the columns of ``like``."""
    spark = like.sparkSession
    folders = [r["folder"] for r in _listed(spark, table_dir).values()]
    return spark.read.schema(like.schema).parquet(*folders) if folders else spark.createDataFrame([], like.schema)
