"""Joins of near points and of overlapping spans against a comparison of every pair, on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from shiftlens.operators.proximity import overlapping_pairs, points_within

DRAW = random.Random(7)
RADIUS_MI = 6371008.8 * 0.000621371


def miles_between(a, b) -> float:
    (p, x), (q, y) = (map(math.radians, point) for point in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * RADIUS_MI * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("miles, spread", [(5.0, 0.2), (5.0, 0.02), (300.0, 9.0), (7000.0, 60.0)])
def test_near_points_equal_brute_force(spark, miles, spread):
    centres = [(0, 0), (39.7, -105), (51.5, 179.99), (-51.5, -180), (89.95, 10), (-90, 0), (72.4, 180)]
    points = [(max(-90.0, min(90.0, lat + DRAW.gauss(0, spread))), (lon + 180 + DRAW.gauss(0, spread) / max(0.02, math.cos(math.radians(lat)))) % 360 - 180)
              for lat, lon in centres for _ in range(25)] + [(90.0, 0.0), (90.0, 120.0), (51.5, 180.0), (51.5, -180.0)]
    frame = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "id long, lat double, lon double")
    found = [(r.key, r.other_key) for r in points_within(frame, "id", "lat", "lon", miles).collect()]
    want = {(i, j): miles_between(a, b) for i, a in enumerate(points) for j, b in enumerate(points)}
    assert len(found) == len(set(found))
    assert not {p for p, d in want.items() if (d <= miles) != (p in set(found)) and abs(d - miles) > 1e-6}
    assert {(j, i) for i, j in found} == set(found)


@pytest.mark.parametrize("moved", [dt.timedelta(0), dt.timedelta(days=-25_000, microseconds=7)])
def test_overlapping_pairs_equal_brute_force(spark, moved):
    base = dt.datetime(2026, 1, 5) + moved
    lengths = [dt.timedelta(hours=4), dt.timedelta(hours=8), dt.timedelta(hours=8, microseconds=1), dt.timedelta(days=9), dt.timedelta(days=400),
               dt.timedelta(days=9000), dt.timedelta(microseconds=1)]
    rows = []
    for key in range(240):  # one worker holds two thirds of the spans
        start = base + dt.timedelta(hours=2 * DRAW.randrange(900))
        rows.append((key % 3 and 1 or key % 7, key, start, start + DRAW.choice(lengths), "clash"))
    rows += [(1, 500, base, base, ""), (1, 501, base + dt.timedelta(days=1), base, ""), (1, 502, None, base, ""), (None, 503, base, base + lengths[3], ""),
             rows[0]]
    frame = spark.createDataFrame(rows, "worker long, id long, start timestamp_ntz, end timestamp_ntz, span string")
    valid = {r for r in rows if r[0] is not None and r[2] and r[3] > r[2]}
    want = [(a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3])) for a in valid for b in valid
            if a[0] == b[0] and (a[2], a[1]) < (b[2], b[1]) and b[2] < a[3]]
    again = [w for w in want for _ in range(2 if 0 in w[1:3] else 1)]  # the span given twice pairs twice
    assert sorted(map(tuple, overlapping_pairs(frame, "worker", "id", "start", "end").collect())) == sorted(again)


def test_no_spans(spark):
    assert overlapping_pairs(spark.createDataFrame([], "w long, id long, s timestamp_ntz, e timestamp_ntz"), "w", "id", "s", "e").count() == 0
