"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.llm.staging import staged

SHARDS = 24
ROW_BYTES = 8


def _bid(key: Column, shard: int, weight: float) -> Column:
    """The shard's bid for a key; the lowest wins, and a shard wins as often as its weight says."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(1)) / F.lit(2.0**53)
    return F.struct((-F.log(draw) / F.lit(float(weight))).alias("bid"), F.lit(shard).alias("shard"))


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of each key. Only the key and the weights decide, so a
    shard that is added takes keys only into itself. Null keys share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    return F.array_min(F.array(*(_bid(key, k, w) for k, w in enumerate(weights))))["shard"]


def shard_records(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, grown: Sequence[float] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per record: id, ``size`` (bytes of the text and of the row), ``text_crc32``,
    ``shard``, ``slot`` (its place there, gapless from 0) and ``grown_shard``, the
    shard under the weights ``grown`` (by default one more shard of weight 1).

    Slots are counted within each part of the input first and then shifted by the
    parts before, so no task sees a whole shard. A null text has no bytes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), rendezvous(F.col(id_col), weights).alias("shard"),
        rendezvous(F.col(id_col), grown or (*weights, 1.0)).alias("grown_shard"), F.spark_partition_id().alias("part")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
             .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32")
    return rows.withColumn("place", F.row_number().over(within) - 1).join(parts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard")


def shard_report(docs: DataFrame) -> DataFrame:
    """:func:`shard_records` with the law that holds for the shards: the key decides."""
    return shard_records(docs).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
