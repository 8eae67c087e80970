"""Tables stored by a key are joined and grouped where they lie."""

from __future__ import annotations

from shiftlens.sources import sinks
from shiftlens.sources.tables import Sources


def test_joining_stored_tables_moves_neither(spark, odd_tables, scratch_dir):
    src = Sources(spark, odd_tables)

    def store():
        return (sinks.publish_keyed(src.worker_log, "kept_log", scratch_dir, "worker_id", 4),
                sinks.publish_keyed(src.bookings, "kept_bookings", scratch_dir, "worker_id", 4))

    store()
    log, bookings = store()  # storing again replaces the copies
    assert log.exceptAll(src.worker_log).count() == src.worker_log.exceptAll(log).count() == 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = log.groupBy("worker_id").count().join(bookings.groupBy("worker_id").agg({"id": "max"}), "worker_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Exchange" not in plan
        assert joined.count() == src.worker_log.select("worker_id").intersect(src.bookings.select("worker_id")).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_old_versions_are_named(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    first = sinks.publish_version(spark.range(3), table)
    assert sinks.superseded_versions(spark, table) == []
    second = sinks.publish_version(spark.range(4), table)
    assert sinks.superseded_versions(spark, table) == [first]
    assert sinks.current_version_path(spark, table) == second and spark.read.parquet(first).count() == 3
