"""Booking features, monthly history and the drift report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shiftlens.clock import month_starts
from shiftlens.plans.drift import feature_drift
from shiftlens.plans.ingest import label_work_experience

BOOKING_SQL = """
SELECT h.*, c.same_day_booked_shifts, c.n_days_shift_book, c.avg_shift_booked, d.dist AS commute_dist,
       b.dist AS centre_dist, s.shift_style
FROM ({booking_history}) h
LEFT JOIN ({booking_cadence}) c ON c.worker_id = h.worker_id AND c.shift_id = h.shift_id AND c.booked_time = h.booked_time
LEFT JOIN ({commute_distance}) d ON d.worker_id = h.worker_id AND d.shift_id = h.shift_id
LEFT JOIN ({business_centre_distance}) b ON b.business_id = h.business_id
LEFT JOIN (SELECT DISTINCT worker_id, shift_id, booked_time, shift_style FROM ({workload_style})) s
  ON s.worker_id = h.worker_id AND s.shift_id = h.shift_id AND s.booked_time = h.booked_time
WHERE h.worker_id IS NOT NULL
"""


def test_month_starts():
    assert [c.as_of_value.month for c in month_starts("2025-11-02", "2026-01-01")] == [12, 1]


def test_drift_against_brute_force(spark):
    a, b = [1.0, 2.0, 2.0, None, -3.5, 700.0], [2.0, 2.0, 0.0, 5.0]
    frames = [spark.createDataFrame([(x, None) for x in side], "rv_x double, rv_empty double") for side in (a, b)]
    rows = {r["feature_name"]: r for r in feature_drift([("made_up", *frames)]).collect()}
    known = [[x for x in side if x is not None] for side in (a, b)]
    gap = max(abs(sum(v <= x for v in known[0]) / 5 - sum(v <= x for v in known[1]) / 4) for x in sum(known, []))
    assert rows["rv_x"]["max_gap"] == pytest.approx(gap)
    assert (rows["rv_x"]["n_a"], rows["rv_x"]["n_b"], rows["rv_x"]["mean_b"]) == (5, 4, 2.25)
    assert tuple(rows["rv_empty"])[2:] == (0, 0, None, None, None)
    same = feature_drift([("made_up", frames[0], frames[0])]).where("feature_name = 'rv_x'").first()
    assert same["max_gap"] == 0


def test_drift_of_empty_runs_keeps_every_feature(spark):
    none = spark.createDataFrame([], "rv_x long, other string")
    assert [tuple(r) for r in feature_drift([("made_up", none, none)]).collect()] == [
        ("made_up", "rv_x", 0, 0, None, None, None)]


@pytest.mark.parametrize("month, year, got, reason", [  # texts made up for the test
    (" 3 ", "2019", (3, 2019), None), ("0012", None, (12, None), None), ("", " ", (None, None), None),
    ("13", "20l9", (None, None), "startmonth"), ("3\n", "2019", (None, 2019), "startmonth"), ("1", "19", (1, None), "startyear")])
def test_months_and_years_from_text(spark, small_tables, month, year, got, reason):
    rows = spark.read.parquet(f"{small_tables}/work_experience.parquet").limit(1).withColumns(
        {"startmonth": F.lit(month), "startyear": F.lit(year), "endmonth": F.lit(None).cast("string"),
         "endyear": F.lit(None).cast("string")})
    row = label_work_experience(rows).first()
    assert ((row["start_month"], row["start_year"]), row["reason"]) == (got, reason)
