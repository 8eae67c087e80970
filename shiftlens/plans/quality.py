"""Data checks over the source tables and the feature sets.

Each function returns the violations (zero rows passes) or, for the grouped
checks, a small table of failure counts. Violations stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.config import KNOWN_EVENT_CODES
from shiftlens.operators import checks
from shiftlens.operators.windows import next_in_order


def check_overlapping_shifts(shifts: DataFrame) -> DataFrame:
    """Completed shifts of a worker whose actual range is open, inverted, empty, or
    runs past the start of the worker's next range (ordered by start, then id).

    The next range is found per worker and start day, then carried across days,
    so one worker with very many shifts is not sorted in a single task."""
    ranges = shifts.where(F.col("worker_id").isNotNull() & F.col("actual_starts_at").isNotNull()).select(
        "id", "worker_id", "actual_starts_at", "actual_ends_at")
    with_next = next_in_order(ranges, ["worker_id"], ["actual_starts_at", "id"], "actual_starts_at",
                              "__next_lower", bucket=F.to_date(F.col("actual_starts_at")))
    lo, hi, nxt = F.col("actual_starts_at"), F.col("actual_ends_at"), F.col("__next_lower")
    reason = (F.when(hi.isNull(), F.lit("open")).when(hi < lo, F.lit("inverted"))
              .when(hi == lo, F.lit("empty")).when(nxt.isNotNull() & (hi > nxt), F.lit("overlap")))
    return with_next.select("id", "worker_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def check_shift_times(shift_groups: DataFrame) -> DataFrame:
    """Groups created after they started, or ending at or before their start."""
    bad = (F.col("created_at") > F.col("starts_at")) | (F.col("ends_at") <= F.col("starts_at"))
    return shift_groups.where(F.coalesce(bad, F.lit(False))).select("id", "created_at", "starts_at", "ends_at")


def check_geocode_share(workers: DataFrame, at_least: float = 0.95, at_most: float = 1.0) -> DataFrame:
    return checks.check_not_null_share(workers, "geocode", at_least, at_most)


def check_log_id_unique(worker_log: DataFrame) -> DataFrame:
    return checks.check_unique(worker_log, "id")


def check_rejected_levels(level_log: DataFrame, rejected: tuple[str, ...] = ("diamond", "Gold", "")) -> DataFrame:
    return checks.check_rejected_values(level_log, "level", list(rejected))


def check_event_codes(worker_log: DataFrame) -> DataFrame:
    return checks.check_accepted_values(worker_log, "event", KNOWN_EVENT_CODES).select(
        F.col("event").cast("int"), F.col("n_rows").cast("bigint"))


def check_rating_range(shifts: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Shifts with a worker or business rating outside [lo, hi]; NULL ratings pass."""
    def out(c):
        return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))
    return shifts.where(out("rating_by_worker") | out("rating_by_business")).select(
        "id", "rating_by_worker", "rating_by_business")


def check_log_shift_links(worker_log: DataFrame, shifts: DataFrame) -> DataFrame:
    return checks.check_relationship(worker_log, "shift_id", shifts, "id").select("id", "shift_id")


def check_booking_cardinality(worker_log: DataFrame, shifts: DataFrame) -> DataFrame:
    """(shift, n) pairs on one side only: distinct assigned workers in the log per
    shift against one per shifts row that names a worker."""
    log = worker_log.where((F.col("event") == 9) & (F.col("is_deleted") == 0))
    named = shifts.where(F.col("worker_id").isNotNull())
    a = log.groupBy("shift_id").agg(F.count_distinct("worker_id").alias("n"))
    b = named.select(F.col("id").alias("shift_id"), F.lit(1).cast("bigint").alias("n"))
    left = a.subtract(b).withColumn("which_side", F.lit("log"))
    right = b.subtract(a).withColumn("which_side", F.lit("shifts"))
    return left.unionByName(right).select("which_side", "shift_id", F.col("n").cast("bigint"))


def check_feature_health(features: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: 'at_least_one' fails if it has no non-NULL value, 'not_constant'
    if it has exactly one distinct non-NULL value. One pass over the features."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), (F.min(c) == F.max(c)).alias(f"{c}__same")]
    stats = features.agg(*aggs)
    rows = []
    for c in columns:
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("at_least_one").alias("check_name"),
                             F.when(F.col(f"{c}__n") == 0, 1).otherwise(0).cast("bigint").alias("failures")))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("not_constant").alias("check_name"),
                             F.when(F.col(f"{c}__same"), 1).otherwise(0).cast("bigint").alias("failures")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def key_checks(name: str, df: DataFrame, keys: list[str], not_null: list[str] | None = None) -> DataFrame:
    """Two rows for one feature set: rows with a NULL key column, and rows that share
    their key with another row (NULLs grouping together)."""
    nn = not_null if not_null is not None else keys
    null_rows = F.lit(False)
    for k in nn:
        null_rows = null_rows | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"),
                                    F.max(F.when(null_rows, 1).otherwise(0)).alias("__null"))
    counts = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("__null") == 1, F.col("__n"))), F.lit(0)).alias("not_null"),
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).alias("unique_combination"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit(name).alias("feature_set"), F.lit("not_null").alias("check_name"),
                 F.col("not_null").cast("bigint").alias("failures")),
        F.struct(F.lit(name).alias("feature_set"), F.lit("unique_combination").alias("check_name"),
                 F.col("unique_combination").cast("bigint").alias("failures")))).alias("r")).select("r.*")


def feature_contract_checks(sets: list[tuple[str, DataFrame, list[str], list[str] | None]]) -> DataFrame:
    """The key checks of every feature set as one table of failure counts."""
    out = None
    for name, df, keys, not_null in sets:
        part = key_checks(name, df, keys, not_null)
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("failures") == 0)


def check_vector_rowcount(vector: DataFrame, workers: DataFrame) -> DataFrame:
    """Snapshot rows against active workers (equal) and against all workers (fewer)."""
    active = workers.where(F.col("worker_status") == "active")
    return (checks.check_row_counts(vector, active, "equal_rowcount", "equal")
            .unionByName(checks.check_row_counts(vector, workers, "fewer_rows", "fewer")))
