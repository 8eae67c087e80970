"""Batch ingest of raw tables, each into a clean table and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.config import KNOWN_EVENT_CODES
from shiftlens.sources import sinks


def label_worker_log(worker_log: DataFrame, shifts: DataFrame) -> DataFrame:
    """Distinct log rows with the first reason that makes one invalid: no shift id,
    a shift id that names no shift, or an unknown event code; NULL when valid."""
    known = shifts.select(F.col("id").alias("__sid")).distinct().withColumn("__known", F.lit(True))
    rows = worker_log.distinct()
    joined = rows.join(known, rows["shift_id"] == known["__sid"], "left")
    reason = (F.when(F.col("shift_id").isNull(), F.lit("null_shift"))
              .when(F.col("__known").isNull(), F.lit("unknown_shift"))
              .when(~F.col("event").isin(KNOWN_EVENT_CODES), F.lit("unknown_code")))
    return joined.select(*worker_log.columns, reason.alias("reason"))


def label_work_experience(jobs: DataFrame) -> DataFrame:
    """Self-reported jobs with their months and years as integers, their flags as
    ``true`` or ``false``, and the first column whose text is no month or year
    (NULL when all are valid; a blank text is valid and gives NULL)."""
    typed, reason = {}, None
    for name, column in (("startmonth", "start_month"), ("startyear", "start_year"),
                         ("endmonth", "end_month"), ("endyear", "end_year")):
        text = F.trim(F.col(name))
        pattern = "^0*([1-9]|1[0-2])\\z" if name.endswith("month") else "^[0-9]{4}\\z"
        wrong = (text != "") & ~text.rlike(pattern)
        typed[name] = F.when(text.rlike(pattern), text.try_cast("int")).alias(column)
        reason = F.when(wrong, F.lit(name)) if reason is None else reason.when(wrong, F.lit(name))
    for name in ("is_present", "is_staffing_agency", "is_deleted"):
        typed[name] = F.when(F.col(name) == 1, "true").when(F.col(name) == 0, "false").alias(name)
    return jobs.select(*[typed.get(c, F.col(c)) for c in jobs.columns], reason.alias("reason"))


def split_valid(labelled: DataFrame, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Publish the rows without a ``reason`` to ``clean_dir`` and the others, with
    their reason, to ``quarantine_dir`` (each a new version; a rerun publishes the
    same content). The labelled rows are written once and both tables are cut from
    them. Returns all labelled rows."""
    stored = sinks.publish_table(labelled, f"{quarantine_dir.rstrip('/')}/_labelled")
    sinks.publish_version(stored.where(F.col("reason").isNull()).drop("reason"), clean_dir)
    sinks.publish_version(stored.where(F.col("reason").isNotNull()), quarantine_dir)
    return stored
