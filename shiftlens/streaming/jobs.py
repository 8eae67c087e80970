"""Structured Streaming jobs over the clickstream and the worker log.

Each job reads Parquet files as they land in a folder, keeps its progress in a
checkpoint folder, and can be stopped and restarted at any point:

Every micro-batch writes its own folder, named by batch id, so a replayed batch
replaces only its own output. Repeated deliveries are found in the stored rows of the
same days, however late they arrive; no row is dropped for being late.

``trigger_once=True`` processes what has landed and stops (``availableNow``),
which is how a scheduled run uses these jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.config import URGENT_HOURS
from shiftlens.functions.dates import elapsed
from shiftlens.operators.aggregate import event_flags
from shiftlens.plans.clickstream import worker_events
from shiftlens.sources.schemas import SCHEMAS

STREAM_FLAGS = ["b_is_worker_assigned", "b_is_worker_unassigned", "b_is_business_cancel", "b_is_no_show",
                "b_is_worker_cancel", "b_is_auto_cancel", "b_is_excuse_cancel", "b_is_shift_lead"]


def read_landing(spark: SparkSession, landing_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def day_spans(rows: DataFrame, day: str, ts: str) -> DataFrame:
    """The first and last ``ts`` (``lo`` and ``hi``) of each ``day``. Repeated deliveries don't change them."""
    return rows.groupBy(day).agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))


def store_new_rows(batch: DataFrame, batch_id: int, store_dir: str, key: str, ts: str, day: str) -> DataFrame:
    """Store the rows of a micro-batch whose ``key`` is not stored yet, under
    ``store_dir/batch=N`` by calendar day of ``ts`` (column ``day``), and return them.

    Repeated deliveries are equal in every column. So on each day that the batch touches,
    only the stored rows between its first and last time there are compared, without the
    batch's own on a replay."""
    from shiftlens.sources import sinks
    spark = batch.sparkSession
    delivered = batch.withColumn(day, F.to_date(ts))
    rows = delivered.dropDuplicates([key])
    if sinks.path_exists(spark, store_dir):
        spans = day_spans(delivered, day, ts).collect()
        schema = T.StructType([*rows.schema.fields, T.StructField("batch", T.IntegerType())])
        near = F.lit(False)
        for span in spans:
            near = near | (F.col(day).isNull() if span[day] is None else (F.col(day) == span[day]) & F.col(ts).between(
                *[F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (span["lo"], span["hi"])]))
        stored = spark.read.schema(schema).parquet(store_dir).where((F.col("batch") != batch_id) & near)
        rows = rows.join(stored.select(key), key, "left_anti").select(rows.columns)
    target = f"{store_dir}/batch={batch_id}"
    rows.write.mode("overwrite").partitionBy(day).parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def _run(writer, trigger_once: bool):
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def ingest_clickstream(spark: SparkSession, landing_dir: str, clean_dir: str, checkpoint_dir: str,
                       trigger_once: bool = True):
    """Store each clickstream event once under ``clean_dir``, by batch and arrival day."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        store_new_rows(batch, batch_id, clean_dir, "event_id", "server_received_at", "received_day")

    events = read_landing(spark, landing_dir, "app_events")
    return _run(events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir), trigger_once)


def _replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)


SESSION = ["event_day", "worker_id", "session_id"]
SESSION_SOURCE = ["event_id", "user_id", "session_id", "event_type", "client_event_time"]  # what a rollup needs of an event
SESSION_PARTS = ("event_day date, worker_id bigint, session_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
                 "num_event_types bigint, num_event_ids bigint, event_types array<string>, batch int")


def session_rollup_stream(spark: SparkSession, landing_dir: str, state_dir: str, rollup_dir: str,
                          checkpoint_dir: str, trigger_once: bool = True):
    """Keep the per day, worker and session rollup current as clickstream files land.

    Each micro-batch stores its new events under ``state_dir``, with the columns that the
    rollup needs, and what they add to their sessions under ``rollup_dir/batch=N``;
    :func:`read_session_rollup` puts these parts together. No batch reads the events of
    earlier ones again, but for the ids that show which are new, and events may arrive
    days late."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = store_new_rows(batch, batch_id, state_dir, "event_id", "client_event_time", "event_day")
        parts = worker_events(new).groupBy(*SESSION).agg(
            F.min("client_event_time").alias("session_start"), F.max("client_event_time").alias("session_end"),
            F.count("event_type").alias("num_event_types"), F.count("event_id").alias("num_event_ids"),
            F.collect_set("event_type").alias("event_types"))
        _replace_partitions(parts.withColumn("batch", F.lit(batch_id)), rollup_dir, "batch")

    # Chosen before the stream starts: inside a micro-batch every use reads all columns it was given.
    events = read_landing(spark, landing_dir, "app_events").select(*SESSION_SOURCE)
    return _run(events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir), trigger_once)


def read_session_rollup(spark: SparkSession, rollup_dir: str) -> DataFrame:
    """The current rollup from the parts of all batches, as the batch job gives it."""
    from shiftlens.sources import sinks
    parts = (spark.read.schema(SESSION_PARTS).parquet(rollup_dir) if sinks.path_exists(spark, rollup_dir)
             else spark.createDataFrame([], SESSION_PARTS))
    whole = parts.groupBy(*SESSION).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("num_event_types").alias("num_event_types"), F.sum("num_event_ids").alias("num_event_ids"),
        F.size(F.array_distinct(F.flatten(F.collect_set("event_types")))).cast("bigint").alias("num_unique_event_types"))
    # Every event is stored once, so its ids are all different.
    return whole.select(*SESSION, "session_start", "session_end", elapsed("second", "session_start", "session_end").alias(
        "session_length_seconds"), "num_event_types", "num_event_ids", "num_unique_event_types", F.col("num_event_ids").alias("num_unique_event_id"))


def event_flags_stream(spark: SparkSession, landing_dir: str, partials_dir: str, checkpoint_dir: str,
                       trigger_once: bool = True):
    """Maintain per worker and shift outcome flags from the worker log as it lands.

    Flags are maxima, so each micro-batch stores its own partial rollup under
    ``partials_dir/batch=N`` and :func:`read_event_flags` combines the partials
    (and the last folded version, see :func:`fold_event_flags`);
    repeated, late or reordered rows give the same final flags."""
    log = read_landing(spark, landing_dir, "worker_log")

    def apply(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("shift_id").isNotNull() & (F.col("is_deleted") == 0))
        partial = event_flags(kept).select("worker_id", "shift_id", *STREAM_FLAGS).withColumn(
            "batch", F.lit(batch_id))
        _replace_partitions(partial, partials_dir, "batch")

    writer = log.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger_once)


def _combine_flags(rows: DataFrame) -> DataFrame:
    return rows.groupBy("worker_id", "shift_id").agg(*[F.max(c).cast("int").alias(c) for c in STREAM_FLAGS])


def fold_event_flags(spark: SparkSession, partials_dir: str, folded_dir: str) -> int:
    """Fold the previous folded flags and every partial batch up to the newest one
    into a new published version of ``folded_dir`` (see
    :func:`shiftlens.sources.sinks.publish_version`), recording the last batch
    folded. Readers then combine that version with newer partials only, so
    reads stop growing with the number of micro-batches. Returns the last batch
    folded (-1 when there is nothing to fold)."""
    from shiftlens.sources import sinks
    partials = spark.read.parquet(partials_dir)
    last = partials.agg(F.max("batch")).first()[0]
    if last is None:
        return -1
    previous = sinks.current_version_path(spark, folded_dir)
    rows = partials.where(F.col("batch") <= F.lit(last))
    if previous is not None:
        folded = spark.read.parquet(previous)
        through = folded.agg(F.max("folded_through")).first()[0]
        rows = rows.where(F.col("batch") > F.lit(through)).drop("batch").unionByName(folded.drop("folded_through"))
    else:
        rows = rows.drop("batch")
    sinks.publish_version(_combine_flags(rows).withColumn("folded_through", F.lit(int(last))), folded_dir)
    return int(last)


def read_event_flags(spark: SparkSession, partials_dir: str, folded_dir: str | None = None) -> DataFrame:
    """The current flags: the maximum per worker and shift over the folded flags (if
    any) and the partial batches not folded yet."""
    from shiftlens.sources import sinks
    if not sinks.list_data_files(spark, partials_dir) and not sinks.path_exists(spark, partials_dir + "/batch=0"):
        cols = ", ".join(f"{c} int" for c in STREAM_FLAGS)
        partials = spark.createDataFrame([], f"worker_id bigint, shift_id bigint, {cols}, batch int")
    else:
        partials = spark.read.parquet(partials_dir)
    previous = sinks.current_version_path(spark, folded_dir) if folded_dir else None
    if previous is None:
        return _combine_flags(partials.drop("batch"))
    folded = spark.read.parquet(previous)
    through = folded.agg(F.max("folded_through")).first()[0]
    newer = partials.where(F.col("batch") > F.lit(through)).drop("batch")
    return _combine_flags(newer.unionByName(folded.drop("folded_through")))


URGENT = T.StructType([T.StructField(name, kind) for name, kind in (
    ("id", T.LongType()), ("worker_id", T.LongType()), ("shift_id", T.LongType()), ("event", T.IntegerType()),
    ("created_at", T.TimestampNTZType()), ("starts_at", T.TimestampNTZType()), ("hours_before", T.LongType()))])


def urgent_cancellations_stream(spark: SparkSession, landing_dir: str, shifts: Callable[[], DataFrame],
                                shift_groups: Callable[[], DataFrame], out_dir: str, checkpoint_dir: str,
                                trigger_once: bool = True):
    """Store undeleted worker, auto and unassign cancellations logged fewer than 25 hour
    boundaries before the shift start (or after it), once per log row.

    ``shifts`` and ``shift_groups`` are called for every micro-batch, so shifts that
    were added since the stream began are found."""
    hours = elapsed("hour", "created_at", "starts_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        starts = (shifts().select(F.col("id").alias("shift_id"), "shift_group_id")
                  .join(shift_groups().select(F.col("id").alias("shift_group_id"), "starts_at"), "shift_group_id")
                  .drop("shift_group_id"))
        urgent = (batch.where(F.col("event").isin(10, 26, 43) & (F.col("is_deleted") == 0)).join(starts, "shift_id")
                  .where(hours < URGENT_HOURS)
                  .withColumn("hours_before", hours).select(URGENT.names))
        store_new_rows(urgent, batch_id, out_dir, "id", "created_at", "created_day")

    log = read_landing(spark, landing_dir, "worker_log")
    return _run(log.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir), trigger_once)
