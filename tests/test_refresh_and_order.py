"""Refreshed copies, gapless numbers over ranges, and rules as expressions, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shiftlens import jobs
from shiftlens.operators.checks import check_expression, rule_report
from shiftlens.operators.ordering import in_files, numbered
from shiftlens.sources.refresh import read_refreshed, refresh

KIND = "a string, b string, n int, at timestamp_ntz"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def at(month: int, day: int = 5) -> dt.datetime:
    return dt.datetime(2026, month, day)


def test_only_changed_months_are_written_again(spark, scratch_dir):
    table = f"{scratch_dir}/copy"
    first = [("x", None, 1, at(1)), ("x", None, 1, at(1)), ("y", "z", 2, at(2)), ("q", "r", 3, at(3)), ("none", None, 0, None), ("gone", None, 0, at(6))]
    # A moved value, one repeat less, a late row in a new month, and a month that is gone.
    later = [("x", None, 1, at(1)), (None, "x", 1, at(1)), ("y", "z", 2, at(2, 5)), ("q", "r", 3, at(3)), ("q", "r", 3, at(3)), ("none", None, 0, None),
             ("new", None, 9, at(12))]

    def run(data, **options):
        frame = spark.createDataFrame(data, KIND).repartition(3)
        found = {r.period and r.period.month: tuple(r)[1:] for r in refresh(frame, table, "at", **options).collect()}
        assert rows(read_refreshed(table, frame)) == rows(frame)
        return found

    def files():
        return set(read_refreshed(table, spark.createDataFrame([], KIND)).inputFiles())

    assert run(first) == {1: (0, 2, True), 2: (0, 1, True), 3: (0, 1, True), 6: (0, 1, True), None: (0, 1, True)}
    before = files()
    assert run(later) == {1: (2, 2, True), 2: (1, 1, False), 3: (1, 2, True), 6: (1, 0, True), 12: (0, 1, True), None: (1, 1, False)}
    assert {f for f in before if "2026-02" in f or "none" in f} == before & files()
    assert not any(r[2] for r in run(later).values())
    assert all(r[2] for r in run(later, full_refresh=True).values())
    assert run([]) == {k: (n, 0, True) for k, n in {1: 2, 2: 1, 3: 2, 12: 1, None: 1}.items()}


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_numbers_follow_the_order_without_gaps(spark, scratch_dir, size):
    draw = random.Random(size)
    given = [(draw.choice([None, 1, 1, 1, draw.randrange(50)]), k) for k in range(size)]
    folder = f"{scratch_dir}/{size}"

    def stage(name, df):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    found = numbered(spark.createDataFrame(given, "k int, id long").repartition(7), ["k", "id"], "seq", stage)
    assert [tuple(r)[1:] for r in found.orderBy("seq").collect()] == sorted(given, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [r.seq for r in found.orderBy("seq").collect()] == list(range(1, size + 1))
    spread = in_files(found, "seq", 900).withColumn("file", F.spark_partition_id()).groupBy("file").agg(F.min("seq"), F.max("seq"))
    assert rows(spread) == sorted(((k, 900 * k + 1, min(size, 900 * k + 900)) for k in range(-(-size // 900))), key=repr)


def test_rules_count_the_rows_that_the_check_returns(spark, odd_tables):
    frame = spark.createDataFrame([(1, 2), (2, 1), (None, 3), (5, 4)], "a int, b int")
    report = rule_report({"t": frame, "empty": frame.limit(0)}, [("less", "t", "a < b"), ("known", "t", "a is not null"), ("less_too", "empty", "a < b")])
    assert rows(report) == [("known", "t", 4, 1, 25.0, False), ("less", "t", 4, 2, 50.0, False), ("less_too", "empty", 0, 0, 0.0, True)]
    assert check_expression(frame, "a < b").count() == 2
    assert jobs.source_rule_checks(spark, odd_tables).count() == len(jobs.SOURCE_RULES)
