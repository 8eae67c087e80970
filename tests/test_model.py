"""The late-cancellation classifier: what it may know, and whether it learns."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftlens.clock import DEFAULT_AS_OF, Clock
from shiftlens.plans.model import fit_and_score, training_rows
from shiftlens.sources.tables import Sources
from tests.compare import normalize


def test_later_log_rows_change_no_features(spark, small_tables):
    src, cut = Sources(spark, small_tables), "2025-09-01"
    early = Sources(spark, small_tables, {"worker_log": src.worker_log.where(F.col("created_at") < cut)})
    # the label may depend on later cancellations, the features may not
    whole, known = (training_rows(s, Clock.at(DEFAULT_AS_OF)).where(F.col("booked_time") < cut).drop("label").distinct()
                    for s in (src, early))
    rows = normalize(whole.collect())
    assert rows and rows == normalize(known.collect())


def test_learns_a_planted_signal(spark):
    # bookings made up for the test: long lead times are cancelled more often
    rows = spark.range(4000).select(
        F.col("id").alias("worker_id"), F.col("id").alias("shift_id"),
        F.timestamp_add("MINUTE", F.col("id").cast("int"), F.lit("2026-01-01").cast("timestamp_ntz")).alias("booked_time"),
        (F.pmod(F.xxhash64("id"), F.lit(100)) / 1.0).alias("lead_hours"), F.rand(7).alias("noise"))
    rows = rows.withColumn("label", (F.pmod(F.xxhash64("worker_id", F.lit(1)), F.lit(1000)) < F.col("lead_hours") * 2).cast("double"))
    found = fit_and_score(rows)[1].first()
    assert found["test_auc"] > 0.65 and found["test_recall"] > 0.5
    assert found["test_precision"] > found["test_positives"] / found["test_rows"]
