"""The alternate modes of the feature jobs on made-up rows."""

from __future__ import annotations

import datetime as dt

from shiftlens.clock import Clock
from shiftlens.plans.bookings import workload_style
from shiftlens.plans.profile import experience_features
from shiftlens.sources.schemas import SCHEMAS
from shiftlens.sources.tables import Sources

T = dt.datetime


def test_idle_worker_is_multi_app_unless_idle_counts_as_zero(spark):
    pairs = spark.createDataFrame([(1, 10, T(2026, 3, 1, 9))], "worker_id bigint, shift_id bigint, booked_time timestamp_ntz")
    # one completed shift long before the booking: no hours in the last week
    completed = spark.createDataFrame([(1, T(2026, 1, 1, 8), T(2026, 1, 1, 16), 8, 5)],
                                      "worker_id bigint, actual_starts_at timestamp_ntz, actual_ends_at timestamp_ntz, "
                                      "shift_length bigint, shift_id bigint")
    assert workload_style(pairs, completed).first()["shift_style"] == "multi_app"
    assert workload_style(pairs, completed, idle_as_zero=True).first()["shift_style"] == "inertia"


def test_open_ended_current_job_kept_on_request(spark):
    names = SCHEMAS["work_experience"].fieldNames()
    row = dict.fromkeys(names)
    row.update(id=1, user_id=7, startmonth="1", startyear="2024", endmonth=None, endyear=None, is_present=1,
               is_staffing_agency=0, is_deleted=0, date_created=T(2024, 2, 1), date_modified=T(2025, 1, 1))
    df = spark.createDataFrame([tuple(row[n] for n in names)], SCHEMAS["work_experience"])
    src = Sources(spark, "unused", overrides={"work_experience": df})
    clock = Clock.at("2026-03-15 12:00:00")
    assert experience_features(src, clock).count() == 0
    kept = experience_features(src, clock, keep_open_ended=True).first()
    assert (kept["rv_int_num_unique_current_exps"], kept["rv_int_current_exp_months"]) == (1, 12)
