"""Point-in-time, theta and interval joins against brute-force Python versions on
made-up rows with ties, NULL keys and NULL times."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shiftlens.operators.joins import interval_overlap_sums, prior_excluding

BASE = dt.datetime(2026, 1, 1)


def _ts(rng: random.Random) -> dt.datetime | None:
    if rng.random() < 0.05:
        return None
    # few distinct minutes over a few days, so ties and day buckets both occur
    return BASE + dt.timedelta(hours=rng.randrange(0, 96, 6), minutes=rng.choice([0, 30]))


def _key(rng: random.Random) -> int | None:
    return None if rng.random() < 0.05 else rng.choice([1, 1, 1, 2, 3])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    probes = [(i, _key(rng), _ts(rng), rng.choice([10, 11, 12])) for i in range(120)]
    events = [(_key(rng), _ts(rng), rng.choice([10, 11, 12, 13]), rng.randint(0, 9)) for _ in range(300)]
    return probes, events


def test_prior_excluding_matches_brute_force(spark, rows):
    probes, events = rows
    p = spark.createDataFrame(probes, "pid int, k int, t timestamp_ntz, d int")
    e = spark.createDataFrame(events, "k int, t timestamp_ntz, d int, v int").withColumn("tv", F.col("t"))
    got = prior_excluding(p, e, ["k"], "t", "d", ["tv"])
    res = {r["pid"]: r["tv"] for r in got.collect()}
    for pid, k, t, d in probes:
        seen = [et for ek, et, ed, _ in events if k is not None and t is not None and ek == k
                and et is not None and et < t and ed != d]
        assert res[pid] == (max(seen) if seen else None), (pid, k, t, d)


def test_interval_overlap_matches_brute_force(spark):
    rng = random.Random(3)
    spans = []
    for _ in range(80):
        s = BASE + dt.timedelta(hours=rng.randrange(0, 300))
        e = s + dt.timedelta(hours=rng.randrange(-3, 12))
        spans.append((rng.choice([1, 2]), s, e, (e - s).total_seconds() // 3600))
    probes = [(rng.choice([1, 2, 3]), BASE + dt.timedelta(hours=rng.randrange(0, 320))) for _ in range(60)]
    sp = spark.createDataFrame(spans, "k int, s timestamp_ntz, e timestamp_ntz, len double")
    pr = spark.createDataFrame(probes, "k int, t timestamp_ntz").distinct()
    got = interval_overlap_sums(pr, sp, ["k"], "t", "s", "e", "len", [48, 168],
                                bucket_of=lambda c: F.to_date(c))
    res = {(r["k"], r["t"]): (r["sum_48"], r["n_48"], r["sum_168"], r["n_168"]) for r in got.collect()}
    for k, t in set(probes):
        want = []
        for h in (48, 168):
            hit = [ln for k2, s, e, ln in spans if k2 == k and e > t - dt.timedelta(hours=h) and s <= t]
            want += [float(sum(hit)), len(hit)]
        assert res[(k, t)] == tuple(want), (k, t)


def test_day_split_prior_excluding_matches_brute_force(spark, rows):
    probes, events = rows
    p = spark.createDataFrame(probes, "pid int, k int, t timestamp_ntz, d int")
    e = spark.createDataFrame(events, "k int, t timestamp_ntz, d int, v int").withColumn("tv", F.col("t"))
    got = prior_excluding(p, e, ["k"], "t", "d", ["tv"], bucket_of=lambda c: F.to_date(c))
    res = {r["pid"]: r["tv"] for r in got.collect()}
    assert len(res) == len(probes)
    for pid, k, t, d in probes:
        seen = [et for ek, et, ed, _ in events if k is not None and t is not None and ek == k
                and et is not None and et < t and ed != d]
        assert res[pid] == (max(seen) if seen else None), (pid, k, t, d)


def test_day_split_prior_excluding_with_empty_days(spark):
    rng = random.Random(11)
    events = [(1, BASE + dt.timedelta(days=day, hours=rng.randrange(24)), rng.choice([10, 11]), 0)
              for day in (1, 1, 1, 3, 3, 6) for _ in range(3)]
    probes = [(i, 1, BASE + dt.timedelta(days=rng.randrange(8), hours=rng.randrange(24)), rng.choice([10, 11]))
              for i in range(60)]
    p = spark.createDataFrame(probes, "pid int, k int, t timestamp_ntz, d int")
    e = spark.createDataFrame(events, "k int, t timestamp_ntz, d int, v int").withColumn("tv", F.col("t"))
    got = prior_excluding(p, e, ["k"], "t", "d", ["tv"], bucket_of=lambda c: F.to_date(c))
    res = {r["pid"]: r["tv"] for r in got.collect()}
    for pid, k, t, d in probes:
        seen = [et for _, et, ed, _ in events if et < t and ed != d]
        assert res[pid] == (max(seen) if seen else None), (pid, t, d)
