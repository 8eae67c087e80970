"""Rolling distinct counts from stored daily bitmaps, on events made up here."""

from __future__ import annotations

import datetime as dt

from shiftlens import jobs
from shiftlens.operators.bitmaps import daily_bitmaps, rolling_distinct
from shiftlens.sources.schemas import SCHEMAS

DAY = dt.date(2026, 1, 1)


def after(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_counts_across_gaps_and_distant_ids(spark):
    seen = [(0, 1), (0, 1), (0, 32768), (0, 32769), (3, 1), (3, 9 * 10**18), (9, 0), (40, 5), (1, None), (None, 4)]
    frame = spark.createDataFrame([(None if d is None else after(d), w) for d, w in seen], "day date, worker long").repartition(3)
    got = {r.day: tuple(r)[1:] for r in rolling_distinct(daily_bitmaps(frame, "day", "worker"), {"one": 1, "week": 7, "month": 28}).collect()}
    want = {after(k): tuple(len({w for d, w in seen if w is not None and d is not None and k - n < d <= k}) for n in (1, 7, 28))
            for k in range(41)}
    assert got == want
    assert rolling_distinct(daily_bitmaps(frame.limit(0), "day", "worker"), {"one": 1}).count() == 0


def test_days_added_one_by_one(spark, scratch_dir):
    def events(*seen):
        return [(k, 1, user, "d", "open", dt.datetime(2026, 1, 1 + d, 23, 59), dt.datetime(2026, 2, 1), "", "") for k, (d, user) in enumerate(seen)]

    def run(rows, day=None):
        root = f"{scratch_dir}/{len(rows)}-{day}"
        spark.createDataFrame(rows, SCHEMAS["app_events"]).write.parquet(f"{root}/app_events.parquet")
        return [tuple(r)[1:] for r in jobs.rolling_active_workers(spark, root, day, f"{scratch_dir}/stored").orderBy("day").collect()]

    first = events((0, "7"), (0, "8"))
    assert run(first) == [(2, 2, 2)]
    # The log handed to the next run lacks the first day: its summary is enough.
    assert run(events((1, "007"), (1, " 9 "), (1, "anonymous")), "2026-01-02") == [(2, 3, 3)]
    late = events((1, "7"), (1, "9"), (1, "10"), (1, "10"))
    assert run(late, "2026-01-02") == [(3, 4, 4)]
