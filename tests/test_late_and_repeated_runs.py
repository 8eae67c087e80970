"""Streams whose files land out of order, and runs that are repeated."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shiftlens import jobs
from shiftlens.plans.clickstream import app_session_rollup
from shiftlens.session import shared_dir
from shiftlens.sources.tables import Sources
from shiftlens.streaming import jobs as streams


def test_events_that_land_weeks_late_are_kept_once(spark, odd_tables, scratch_dir):
    events = Sources(spark, odd_tables).app_events
    middle = F.lit("2026-02-15").cast("timestamp_ntz")
    newer, older = events.where(F.col("server_received_at") >= middle), events.where(F.col("server_received_at") < middle)
    landing, clean = f"{scratch_dir}/landing", f"{scratch_dir}/clean"
    for name, part in (("a", newer), ("b", older), ("c", newer.limit(50))):
        part.write.parquet(f"{landing}/slice={name}")
        streams.ingest_clickstream(spark, landing, clean, f"{scratch_dir}/progress")  # stops after each
    stored = spark.read.parquet(clean)
    assert stored.count() == stored.select("event_id").distinct().count() == events.select("event_id").distinct().count()


def test_repeats_are_found_without_grouping_a_batch_by_id_twice(spark, scratch_dir, monkeypatch):
    # made up: rows that come twice in a batch, again in a later one, and without an id or a time
    early = [(1, "2026-03-01 08:00:00"), (1, "2026-03-01 08:00:00"), (2, "2026-03-02 09:00:00"), (3, None), (None, "2026-03-01 07:00:00")]
    late = [(2, "2026-03-02 09:00:00"), (3, None), (4, "2026-03-02 09:00:00"), (4, "2026-03-02 09:00:00"), (None, "2026-03-01 07:00:00")]
    plans, spans = [], streams.day_spans

    def seen(*args):
        plans.append(spans(*args)._jdf.queryExecution().executedPlan().toString())
        return spans(*args)

    monkeypatch.setattr(streams, "day_spans", seen)
    stored = []
    for number, rows in enumerate((early, late, late)):
        batch = spark.createDataFrame(rows, "id long, at string").select("id", F.col("at").cast("timestamp_ntz").alias("at"))
        new = streams.store_new_rows(batch, min(number, 1), f"{scratch_dir}/store", "id", "at", "day")  # the last one is a replay
        stored.append(sorted((r["id"] or 0) for r in new.collect()))
    assert stored == [[0, 1, 2, 3], [0, 4], [0, 4]]
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_session_stream_carries_only_the_columns_of_a_rollup(spark, scratch_dir):
    # made up: events that come twice, late, without a user, type or session, or for another day
    rows = [(i, [7, 7, None, 0][i % 4], ["12", " 12 ", None, "x1", "13"][i % 5], [None, "tap", "view"][i % 3], f"2026-03-0{1 + i % 2} 10:{i:02d}:00")
            for i in range(40)]
    events = spark.createDataFrame(rows, "event_id long, session_id long, user_id string, event_type string, at string").select(
        "event_id", "session_id", "user_id", F.lit("phone").alias("device_id"), "event_type", F.col("at").cast("timestamp_ntz").alias("client_event_time"),
        F.lit("2026-03-09").cast("timestamp_ntz").alias("server_received_at"), F.lit("/a").alias("page_url"), F.lit("{}").alias("event_properties"))
    landing, state, rollup = (f"{scratch_dir}/{name}" for name in ("landing", "state", "rollup"))
    for name, part in (("a", "event_id >= 15"), ("b", "event_id < 25")):
        landed = events.where(part)
        landed.unionByName(landed.where("event_id % 7 = 0")).write.parquet(f"{landing}/slice={name}")
        streams.session_rollup_stream(spark, landing, state, rollup, f"{scratch_dir}/progress")
    whole = app_session_rollup(events)
    got = streams.read_session_rollup(spark, rollup).select(whole.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect())) != []
    assert {*spark.read.parquet(state).columns} == {"event_id", "user_id", "session_id", "event_type", "client_event_time", "event_day", "batch"}


@pytest.mark.parametrize("run_id", ["2026-03-15", "0012", "2026-03-15T12:00:00"])
def test_a_snapshot_run_can_be_repeated(spark, odd_tables, scratch_dir, run_id):
    def once():
        found = jobs.business_vector_snapshot(spark, odd_tables, run_id=run_id, snapshots=f"{scratch_dir}/snapshots",
                                              export_root=f"{scratch_dir}/exports")
        return sorted(map(tuple, found.collect()), key=repr), {r[0] for r in found.select("invocation_uuid").distinct().collect()}

    first, ids = once()
    assert first and ids == {run_id}
    assert once() == (first, ids)


def test_a_cluster_needs_a_shared_folder():
    def session(master, **settings):
        conf = SimpleNamespace(get=lambda key, default=None: settings.get(key.replace(".", "_"), default))
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert shared_dir(session("local[4]", spark_sql_warehouse_dir="/w")) == "/w/shiftlens"
    with pytest.raises(ValueError, match="share"):
        shared_dir(session("spark://host:7077", spark_sql_warehouse_dir="/w"))
    assert shared_dir(session("spark://host:7077", spark_checkpoint_dir="/shared")) == "/shared/shiftlens"
