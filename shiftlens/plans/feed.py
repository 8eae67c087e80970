"""What workers did, from all logs in one feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.sources.tables import Sources

FEED_ORDER = ["happened_at", "source", "source_id"]


def worker_activity(src: Sources) -> DataFrame:
    """One row per log row that isn't deleted, booking, cancelled booking, quiz and tier change,
    without repeated deliveries."""
    def entries(table: DataFrame, source: str, at: str, worker: str = "worker_id", shift: str | None = None,
                detail: str | None = None) -> DataFrame:
        return table.select(F.col(at).alias("happened_at"), F.lit(source).alias("source"), F.col("id").alias("source_id"),
                            F.col(worker).alias("worker_id"), (F.col(shift) if shift else F.lit(None).cast("long")).alias("shift_id"),
                            (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"))

    booked = src.bookings.dropDuplicates(["id"])
    parts = [entries(src.worker_log.dropDuplicates(["id"]).where("is_deleted = 0"), "log", "recorded_at", shift="shift_id", detail="event"),
             entries(booked, "booked", "booked_at", shift="shift_id"),
             entries(booked.where("cancelled_at is not null"), "booking_cancelled", "cancelled_at", shift="shift_id"),
             entries(src.quiz_scores.dropDuplicates(["id"]), "quiz", "created_at", worker="user_id"),
             entries(src.level_log.dropDuplicates(["id"]), "tier", "created_at", detail="level")]
    feed = parts[0]
    for part in parts[1:]:
        feed = feed.unionByName(part)
    return feed
