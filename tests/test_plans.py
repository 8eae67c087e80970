"""Physical plans stay JVM-side, push filters and columns to the scan, and avoid
Cartesian products."""

from __future__ import annotations

import inspect

import pytest

from shiftlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Jobs that only read: every plan is checked. Jobs that publish, export or train run
# Spark jobs while being built and are covered by their own tests.
WRITING_JOBS = {"completed_shifts", "booking_history", "worker_vector_snapshot", "business_vector_snapshot",
                "pair_vector_snapshot", "daily_feature_run", "compact_worker_log", "worker_log_backfill",
                "delimited_export", "worker_log_validated_ingest", "urgent_defect_model", "nearby_supply",
                "number_series", "snapshot_diff", "run_stager", "feature_sets", "work_experience_validated_ingest",
                "worker_history_months", "booking_feature_table", "feature_drift_report"}
# Jobs that put one table-wide figure on every row: exactly one nested-loop join
# whose broadcast side is a global (keyless) aggregate of one row.
ONE_ROW_ATTACHMENTS = {"table_layout_profile"}
READ_ONLY_JOBS = sorted(name for name, fn in vars(jobs).items()
                        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                        and not name.startswith("_") and name not in WRITING_JOBS | ONE_ROW_ATTACHMENTS)


@pytest.mark.parametrize("name", READ_ONLY_JOBS + ["booking_history"])
def test_no_python_or_cartesian(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", sorted(ONE_ROW_ATTACHMENTS))
def test_one_row_attachment_is_the_only_nested_loop(spark, small_tables, name):
    df = getattr(jobs, name)(spark, small_tables)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    physical = _plan(df)
    assert "CartesianProduct" not in physical
    assert physical.count("BroadcastNestedLoopJoin") == 1
    # the broadcast side of the only cross join is an aggregate without grouping keys
    assert plan.count("Join Cross") == 1
    lines = plan.splitlines()
    right = lines[[i for i, line in enumerate(lines) if "Join Cross" in line][0]:]
    keyless = [line for line in right if "+- Aggregate [" in line and "], [" not in line]
    assert keyless


def test_scan_pushdown_and_pruning(spark, small_tables):
    plan = _plan(jobs.worker_history(spark, small_tables))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "worker_log" in line]
    assert scans
    assert "IsNotNull(shift_id)" in scans[0] and "EqualTo(is_deleted,0)" in scans[0]
    assert "device_id" not in plan and "created_at" not in scans[0]


@pytest.mark.parametrize("name", ["worker_history", "pair_history", "check_feature_health"])
def test_counters_need_no_sort_and_no_expansion(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    assert "SortAggregate" not in plan and "Expand" not in plan
