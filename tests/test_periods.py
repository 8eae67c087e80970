"""Daily states stored as changes: days added one by one, repeated days, and keys that come and go."""

from __future__ import annotations

import datetime as dt

from shiftlens import jobs
from shiftlens.clock import Clock
from shiftlens.plans import events
from shiftlens.sources import periods, sinks
from shiftlens.sources.tables import Sources
from pyspark.sql import functions as F

KIND = "id long, n long, note string"
START = dt.date(2026, 1, 1)
STATES = [[(1, 5, None), (2, 0, "a")], [(1, 5, None), (2, 0, "a")], [(2, 0, "b"), (3, 1, None)], [(1, 5, None), (2, 0, "b")], [], [(2, 0, "b")]]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_any_day_is_rebuilt_also_after_repeats(spark, scratch_dir):
    table = f"{scratch_dir}/states"
    frames = [spark.createDataFrame(s, KIND) for s in STATES]
    days = [START + dt.timedelta(days=k) for k in range(len(STATES))]
    nothing = spark.createDataFrame([], "id long, valid_from date, present boolean, n long, note string")
    periods.start_changes(nothing, table, START - dt.timedelta(days=1))
    for k in (0, 1, 1, 2, 0, 3, 4, 2, 5, 5):  # some days are run again
        periods.add_day(frames[k], table, ["id"], days[k])
    found = periods.read_periods(table, frames[0], ["id"])
    for frame, day in zip(frames, days):
        assert rows(periods.state_on(found, day)) == rows(frame)
    assert [r[1] for r in rows(found.where("id = 1"))] == [days[0], days[3]]  # who comes back starts anew
    stored = spark.read.parquet(sinks.current_version_path(spark, table))
    assert stored.where(F.col("added") == F.lit(days[1])).count() == 0  # nothing changed, nothing stored


def test_history_added_day_by_day_equals_one_pass(spark, odd_tables, scratch_dir):
    def until(day, refresh=False):
        return jobs.worker_history_periods(spark, odd_tables, "2026-03-01", day, full_refresh=refresh, target=f"{scratch_dir}/history")

    until("2026-03-02", refresh=True)
    until("2026-03-05")
    until("2026-03-05")
    grown = until("2026-03-06")
    whole = jobs.worker_history_periods(spark, odd_tables, "2026-03-01", "2026-03-06", target=f"{scratch_dir}/whole")
    assert rows(grown) == rows(whole) != []
    src, clock = Sources(spark, odd_tables), Clock.at("2026-03-04")
    known = events.shift_event_flags(src.worker_log.where(F.col("created_at") < clock.as_of))
    assert rows(periods.state_on(whole, dt.date(2026, 3, 4))) == rows(events.worker_history(src, clock, flags=known).drop("ds"))
