"""Data checks on passing and failing inputs, and round trips of the sinks.
All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shiftlens.clock import Clock
from shiftlens.operators import checks
from shiftlens.plans.quality import check_overlapping_shifts, key_checks
from shiftlens.sources import sinks

T = dt.datetime


def test_value_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (None, "c"), (None, "c")], "id int, v string")
    assert checks.check_unique(df, "id").count() == 1
    assert checks.check_unique(df.where("id = 1"), "id").count() == 0
    assert checks.check_not_null_share(df, "v", 0.9).count() == 1
    assert checks.check_not_null_share(df, "v", 0.5).count() == 0
    assert checks.check_at_least_one(df.where("v is null"), "v").count() == 1
    assert checks.check_not_constant(df.where("v = 'c'"), "v").count() == 1
    assert checks.check_not_constant(df, "v").count() == 0
    assert checks.check_range(df, "id", 1, 1).count() == 2
    assert checks.check_rejected_values(df, "v", ["c", "z"]).count() == 1


def test_recency_and_sequence_checks(spark):
    clock = Clock.at("2026-03-15 12:00:00")
    fresh = spark.createDataFrame([(T(2026, 3, 15, 1),)], "t timestamp_ntz")
    stale = spark.createDataFrame([(T(2026, 3, 1),)], "t timestamp_ntz")
    assert checks.check_recency(fresh, "t", clock.as_of, "day", 1).count() == 0
    assert checks.check_recency(stale, "t", clock.as_of, "day", 1).count() == 1
    assert checks.check_recency(stale.limit(0), "t", clock.as_of, "day", 1).count() == 0
    days = spark.createDataFrame([(dt.date(2025, 12, 31),), (dt.date(2026, 1, 1),), (dt.date(2026, 1, 3),)],
                                 "day date")
    gaps = checks.check_sequential(days, "day", 1, "day", "previous_day").collect()
    assert [(r["day"], r["previous_day"]) for r in gaps] == [(dt.date(2026, 1, 3), dt.date(2026, 1, 1))]


def test_overlapping_shift_reasons(spark):
    rows = [(1, 7, T(2026, 1, 1, 8), T(2026, 1, 1, 12)),   # overlaps the next one
            (2, 7, T(2026, 1, 1, 11), T(2026, 1, 1, 13)),  # touches the next: fine
            (3, 7, T(2026, 1, 1, 13), None),               # open
            (4, 8, T(2026, 1, 2, 8), T(2026, 1, 2, 7)),    # inverted
            (5, 8, T(2026, 1, 3, 8), T(2026, 1, 3, 8)),    # empty
            (6, None, T(2026, 1, 3, 8), T(2026, 1, 3, 9))]  # no worker: not checked
    df = spark.createDataFrame(rows, "id bigint, worker_id bigint, actual_starts_at timestamp_ntz, "
                                     "actual_ends_at timestamp_ntz")
    got = {r["id"]: r["reason"] for r in check_overlapping_shifts(df).collect()}
    assert got == {1: "overlap", 3: "open", 4: "inverted", 5: "empty"}


def test_key_checks_count_rows(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 3)], "a int, b int")
    got = {r["check_name"]: r["failures"] for r in key_checks("s", df, ["a", "b"], ["a"]).collect()}
    assert got == {"not_null": 1, "unique_combination": 2}


def test_equality_check_ignores_duplicates(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, 5)], "k int, v int")
    b = spark.createDataFrame([(1, None), (2, 6)], "k int, v int")
    diff = checks.check_equality(a, b)
    assert sorted((r["which_diff"], r["k"]) for r in diff.collect()) == [("a_minus_b", 2), ("b_minus_a", 2)]
    assert checks.equality_failures(a, b, diff) == 3


def test_versions_and_snapshots(spark, scratch_dir):
    t1 = spark.createDataFrame([(1,)], "x int")
    t2 = spark.createDataFrame([(2,), (3,)], "x int")
    sinks.publish_table(t1, f"{scratch_dir}/t")
    sinks.publish_table(t2, f"{scratch_dir}/t")
    assert sorted(r["x"] for r in sinks.read_version(spark, f"{scratch_dir}/t").collect()) == [2, 3]
    snap = f"{scratch_dir}/snap"
    day = dt.date(2026, 3, 14)

    def run(rid, n):
        return spark.createDataFrame([(k, day, rid) for k in range(n)],
                                     "key int, date date, invocation_uuid string")

    sinks.snapshot_append(run("a", 3), snap)
    sinks.snapshot_append(run("b", 2).withColumn("added", F.lit(1)), snap)
    sinks.snapshot_append(run("a", 1), snap)  # a retry of run a replaces only run a
    stored = sinks.read_snapshots(spark, snap)
    counts = {r["invocation_uuid"]: r["count"] for r in stored.groupBy("invocation_uuid").count().collect()}
    assert counts == {"a": 1, "b": 2}
    assert stored.where("invocation_uuid = 'a'").first()["added"] is None


def test_delimited_export_escapes(spark, scratch_dir):
    df = spark.createDataFrame([("a,b", None, T(2026, 1, 2, 3, 4, 5, 600)), ("x\\y", 1, None)],
                               "s string, n int, t timestamp_ntz")
    path = f"{scratch_dir}/out"
    sinks.export_table(df, path, max_file_bytes=1 << 20, manifest=True)
    lines = sorted(r["value"] for r in spark.read.text(path).collect())
    assert lines == ["a\\,b,,2026-01-02 03:04:05.000600", "x\\\\y,1,"]
    head = f"{scratch_dir}/head"
    sinks.export_table(df.where("n = 1"), head, delimiter="|", header=True)
    assert [r["value"] for r in spark.read.text(head).collect()] == ["s|n|t", "x\\\\y|1|"]


def test_export_keeps_the_size_limit_without_many_files(spark, scratch_dir):
    rows = [(i, "é" * (300_000 if i == 7 else 90)) for i in range(400)]  # two bytes a letter, one very long row
    df = spark.createDataFrame(rows, "id int, s string").repartition(5)
    for header in (False, True):
        for limit, most in ((1 << 20, 1), (20_000, 6)):
            path = f"{scratch_dir}/{limit}-{header}"
            sinks.export_table(df, path, header=header, max_file_bytes=limit)
            sizes = sorted(size for _, size in sinks.list_data_files(spark, path) if size)
            assert len(sizes) <= most and sizes[-1] <= limit + 600_010
            assert all(size <= limit + 190 for size in sizes[:-1])
            lines = [r["value"] for r in spark.read.text(path).collect()]
            assert lines.count("id,s") == (len(sizes) if header else 0)
            assert sorted(x for x in lines if x != "id,s") == sorted(f"{i},{s}" for i, s in rows)


def test_snapshot_comparison_reports_its_failures(spark, odd_tables, caplog):
    from shiftlens import jobs
    with caplog.at_level("INFO", logger="shiftlens.jobs"):
        assert jobs.snapshot_diff(spark, odd_tables, as_of_b="2026-03-15 12:00:00").count() == 0
        found = jobs.snapshot_diff(spark, odd_tables).count()
    counts = [r.args[0] for r in caplog.records if r.name == "shiftlens.jobs"]
    assert found and counts[0] == 0 and counts[1] >= found


def test_backfill_resumes_without_repeats(spark, scratch_dir):
    rows = [(i, T(2026, 1, 1) + dt.timedelta(days=i)) for i in range(20)]
    log = spark.createDataFrame(rows, "id int, created_at timestamp_ntz")

    def build(lo, hi):
        return sinks.between_bounds(log, "created_at", lo, hi)

    target = f"{scratch_dir}/bf"
    start, stop = T(2026, 1, 1), T(2026, 1, 12)
    sinks.period_backfill(build, target, "created_at", start, stop, spark, "week", full_refresh=True)
    sinks.period_backfill(build, target, "created_at", start, T(2026, 1, 25), spark, "week")
    got = sorted(r["id"] for r in sinks.read_version(spark, target).collect())
    # the row exactly at start is never loaded; every other row once
    assert got == list(range(1, 20))


def test_compaction_keeps_rows_and_sorts_files(spark, scratch_dir):
    rows = [(i % 5, T(2026, 1, 1) + dt.timedelta(minutes=(i * 37) % 101), i) for i in range(200)] * 2
    df = spark.createDataFrame(rows, "worker_id int, created_at timestamp_ntz, id int").repartition(7)
    out = sinks.compact_table(df, f"{scratch_dir}/c", ["worker_id", "created_at", "id"], input_bytes=10,
                              target_file_bytes=1)
    assert sorted(map(tuple, out.collect())) == sorted(rows)
    prof = sinks.table_layout_profile(spark, sinks.current_version_path(spark, f"{scratch_dir}/c"),
                                      ["worker_id", "created_at", "id"])
    assert prof.agg(F.max("pct_unsorted")).first()[0] == 0.0


def test_typed_read_rejects_a_mismatched_file(spark, scratch_dir):
    import pytest
    from shiftlens.sources.tables import SchemaMismatchError, read_source
    # a made-up regions table whose id is text instead of a 64-bit integer
    bad = spark.createDataFrame([("1", "a", "A", "1,2", "UTC")], "id string, name string, displayname string, "
                                                                 "geocode string, timezone string")
    bad.write.parquet(f"{scratch_dir}/regions.parquet")
    with pytest.raises(SchemaMismatchError):
        read_source(spark, scratch_dir, "regions")


def test_typed_read_checks_every_file(spark, small_tables, scratch_dir):
    import pytest
    from shiftlens.sources.tables import SchemaMismatchError, read_source
    regions = read_source(spark, small_tables, "regions")
    for part in range(3):
        regions.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/good/regions.parquet")
        # made up: one of three files lacks a column
        (regions.drop("geocode") if part == 1 else regions).coalesce(1).write.mode("append").parquet(
            f"{scratch_dir}/bad/regions.parquet")
    assert read_source(spark, f"{scratch_dir}/good", "regions").count() == 3 * regions.count()
    with pytest.raises(SchemaMismatchError, match="geocode"):
        read_source(spark, f"{scratch_dir}/bad", "regions")


def test_backfill_can_include_the_start(spark, scratch_dir):
    rows = [(i, T(2026, 1, 1) + dt.timedelta(days=i)) for i in range(5)]
    log = spark.createDataFrame(rows, "id int, created_at timestamp_ntz")

    def build(lo, hi):
        return sinks.between_bounds(log, "created_at", lo, hi)

    target = f"{scratch_dir}/bf_start"
    sinks.period_backfill(build, target, "created_at", T(2026, 1, 1), T(2026, 1, 10), spark, "week",
                          full_refresh=True, include_start=True)
    assert sorted(r["id"] for r in sinks.read_version(spark, target).collect()) == [0, 1, 2, 3, 4]


def test_exclusive_ranges_split_by_day_equal_plain(spark):
    rows = [(i, 1 + i % 2, T(2026, 1, 1) + dt.timedelta(hours=7 * i), T(2026, 1, 1) + dt.timedelta(hours=7 * i + (i % 9)))
            for i in range(60)]
    df = spark.createDataFrame(rows, "id int, k int, lo timestamp_ntz, hi timestamp_ntz")
    for gaps in ("allowed", "not_allowed", "required"):
        plain = checks.check_exclusive_ranges(df, "lo", "hi", ["k"], gaps=gaps, order_extra=["id"])
        split = checks.check_exclusive_ranges(df, "lo", "hi", ["k"], gaps=gaps, order_extra=["id"],
                                              bucket=F.to_date("lo"))
        assert sorted((r["id"], r["reason"]) for r in plain.collect()) == \
            sorted((r["id"], r["reason"]) for r in split.collect())


def test_folded_event_flags_equal_all_partials(spark, scratch_dir):
    from shiftlens.streaming.jobs import STREAM_FLAGS, fold_event_flags, read_event_flags

    def partial(batch, rows):
        cols = ", ".join(f"{c} int" for c in STREAM_FLAGS)
        df = spark.createDataFrame([(w, s, *flags, batch) for w, s, flags in rows],
                                   f"worker_id bigint, shift_id bigint, {cols}, batch int")
        df.write.mode("append").partitionBy("batch").parquet(f"{scratch_dir}/partials")

    zero, one = [0] * len(STREAM_FLAGS), [1] + [0] * (len(STREAM_FLAGS) - 1)
    partial(0, [(1, 10, zero), (2, 20, one)])
    partial(1, [(1, 10, one)])
    fold_event_flags(spark, f"{scratch_dir}/partials", f"{scratch_dir}/folded")
    partial(2, [(3, 30, one), (2, 20, zero)])
    whole = sorted(map(tuple, read_event_flags(spark, f"{scratch_dir}/partials").collect()))
    mixed = sorted(map(tuple, read_event_flags(spark, f"{scratch_dir}/partials", f"{scratch_dir}/folded").collect()))
    assert whole == mixed and len(whole) == 3
    fold_event_flags(spark, f"{scratch_dir}/partials", f"{scratch_dir}/folded")
    again = sorted(map(tuple, read_event_flags(spark, f"{scratch_dir}/partials", f"{scratch_dir}/folded").collect()))
    assert again == whole


def test_frame_export_seed_and_view_round_trips(spark, scratch_dir):
    from pyspark.sql import types as Ty
    df = spark.createDataFrame([(1, "a, b", T(2026, 1, 2, 3, 4, 5)), (2, " x ", None)],
                               "id bigint, name string, t timestamp_ntz")
    sinks.export_frame(df, f"{scratch_dir}/pq", fmt="parquet", partition_by=["id"])
    back = spark.read.parquet(f"{scratch_dir}/pq")
    assert sorted((r["id"], r["name"]) for r in back.collect()) == [(1, "a, b"), (2, " x ")]
    sinks.export_frame(df.select("id", "name"), f"{scratch_dir}/csv", fmt="csv", header=True)
    schema = Ty.StructType([Ty.StructField("id", Ty.LongType()), Ty.StructField("name", Ty.StringType())])
    seed = sinks.load_seed(spark, f"{scratch_dir}/csv", schema)
    assert sorted(map(tuple, seed.collect())) == [(1, "a, b"), (2, " x ")]
    view = sinks.publish_view(seed, "seeds", "venues")
    assert spark.table(view).count() == 2


def test_table_discovery_by_pattern(spark, scratch_dir):
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch_dir}/d1")
    spark.sql("CREATE DATABASE IF NOT EXISTS clicks_daily")
    spark.sql(f"CREATE TABLE IF NOT EXISTS clicks_daily.app_events_20260101 USING parquet LOCATION '{scratch_dir}/d1'")
    spark.createDataFrame([(2, "y")], "x int, y string").createOrReplaceTempView("app_events_20260102")
    assert "app_events_20260102" in sinks.matching_tables(spark, "APP_EVENTS_2026%")
    assert sinks.matching_tables(spark, "app_events_%", database_pattern="clicks%") == [
        "clicks_daily.app_events_20260101"]
    both = sinks.scan_matching_tables(spark, "app_events_2026010_", exclude=["app_events_20260103"])
    assert both.columns[0] == "_source_table"


def test_pair_snapshot_export_round_trip(spark, small_tables, scratch_dir):
    import json
    from shiftlens import jobs
    stored = jobs.pair_vector_snapshot(spark, small_tables, run_id="run-x", snapshots=f"{scratch_dir}/snap",
                                       export_root=f"{scratch_dir}/exp")
    folder = f"{scratch_dir}/exp/run-x/pair_vector__drop__"
    lines = [r["value"] for r in spark.read.text(folder).collect()]
    header = "|".join(stored.columns)
    body = [line for line in lines if line != header]
    n = stored.count()
    assert lines.count(header) >= 1 and len(body) == n
    keys = sorted(line.split("|")[0] for line in body)
    assert keys == sorted(r["key"] for r in stored.select("key").collect())
    manifest = json.load(open(f"{folder}/_manifest.json"))
    assert len(manifest["entries"]) == lines.count(header)
    # a rerun of the same run id replaces its own rows only
    again = jobs.pair_vector_snapshot(spark, small_tables, run_id="run-x", snapshots=f"{scratch_dir}/snap",
                                      export_root=f"{scratch_dir}/exp2")
    assert again.count() == n


def test_delimited_export_job_has_one_line_per_row(spark, small_tables, scratch_dir):
    import re
    from shiftlens import jobs
    from shiftlens.sources.tables import Sources
    lines = [r["line"] for r in jobs.delimited_export(spark, small_tables, path=f"{scratch_dir}/shifts").collect()]
    shifts = Sources(spark, small_tables).shifts
    assert len(lines) == shifts.where("is_cancelled = 0").count()
    # unescaped delimiters split each line into exactly one field per column
    fields = [re.split(r"(?<!\\),", line) for line in lines]
    assert {len(f) for f in fields} == {len(shifts.columns)}
