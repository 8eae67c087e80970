"""Outcome counters built from the worker event log.

The log is rolled up once to one row per worker and shift
(:func:`shift_event_flags`), then placed in time by the shift group's start.
History counters look at shifts that started before the clock, upcoming
counters at shifts that start after it; a shift starting exactly at the clock
is in neither.

The history counters leave out each worker's most recent past shift, because
the original features kept the last row of a running sum over *earlier* rows.
Here that is computed without sorting: ``sum(flag) - max_by(flag, (start,
shift_id))`` per worker, one partial aggregate instead of a window per worker.
The upcoming counters, computed the same way over *later* rows, are always 0;
``mode="total"`` gives the evidently intended count of all future shifts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.clock import Clock
from shiftlens.config import EVENT_CODES
from shiftlens.operators.aggregate import event_flags
from shiftlens.sources.tables import Sources

# History counters: output name and the flag it counts.
HISTORY_COUNTERS = [
    ("worker_assigneds", "b_is_worker_assigned"),
    ("worker_unassigneds", "b_is_worker_unassigned"),
    ("business_cancels", "b_is_business_cancel"),
    ("no_shows", "b_is_no_show"),
    ("no_shows_corrected", "b_is_no_show_corrected"),
    ("auto_cancels", "b_is_auto_cancel"),
    ("worker_cancels", "b_is_worker_cancel"),
    ("excuse_cancels", "b_is_excuse_cancel"),
    ("minor_tardies", "b_is_minor_tardy"),
    ("major_tardies", "b_is_major_tardy"),
    ("shift_leads", "b_is_shift_lead"),
]

# Upcoming counters: no no-shows or tardies, which cannot be known in advance.
UPCOMING_COUNTERS = [
    ("worker_assigneds", "b_is_worker_assigned"),
    ("worker_unassigneds", "b_is_worker_unassigned"),
    ("business_cancels", "b_is_business_cancel"),
    ("auto_cancels", "b_is_auto_cancel"),
    ("worker_cancels", "b_is_worker_cancel"),
    ("excuse_cancels", "b_is_excuse_cancel"),
    ("shift_leads", "b_is_shift_lead"),
]

PAIR_COUNTERS = [
    ("assigneds_with_business", "b_is_worker_assigned"),
    ("unassigneds_with_business", "b_is_worker_unassigned"),
]

FLAG_COLUMNS = [
    "b_is_business_cancel", "b_is_rated_by_worker", "b_is_rated_by_business",
    "b_is_worker_assigned", "b_is_worker_unassigned", "b_is_no_show", "b_is_no_show_corrected",
    "b_is_worker_cancel", "b_is_auto_cancel", "b_is_excuse_cancel", "b_is_minor_tardy",
    "b_is_major_tardy", "b_is_event_hold_released", "b_is_event_hold_active", "b_is_shift_lead",
]
TIME_COLUMNS = [
    "ts_worker_assigned_at", "ts_worker_unassigned_at", "ts_no_show_at",
    "ts_no_show_corrected_at", "ts_worker_cancel_at", "ts_auto_cancel_at",
    "ts_excuse_cancel_at", "ts_shift_lead_at",
]


def shift_event_flags(worker_log: DataFrame) -> DataFrame:
    """One row per (worker, shift) of undeleted log rows that name a shift, with a
    0/1 flag per known code and the kept event times. Repeated deliveries change
    nothing, and other codes still create the row."""
    kept = worker_log.where(F.col("shift_id").isNotNull() & (F.col("is_deleted") == 0))
    flags = event_flags(kept)
    return flags.select("worker_id", "shift_id", *FLAG_COLUMNS, *TIME_COLUMNS)


def flags_with_start(flags: DataFrame, src: Sources, with_business: bool = False) -> DataFrame:
    """Place each rolled-up shift in time by its group's start; shifts or groups
    that do not exist drop out. Optionally add the business of the shift's gig
    template (NULL unless it exists in businesses) and that business's region."""
    shifts = src.shifts.select(F.col("id").alias("shift_id"), "shift_group_id", "gig_id")
    groups = src.shift_groups.select(F.col("id").alias("shift_group_id"),
                                     F.col("starts_at").alias("start"))
    placed = flags.join(shifts, "shift_id").join(groups, "shift_group_id")
    if with_business:
        businesses = src.businesses.select(F.col("id").alias("business_id"), F.col("region"))
        templates = src.gig_templates.select(F.col("id").alias("gig_id"),
                                             F.col("business_id").alias("template_business"))
        known = templates.join(businesses, templates["template_business"] == businesses["business_id"],
                               "inner").select("gig_id", "business_id", "region")
        placed = placed.join(known, "gig_id", "left")
    return placed


def _order_key() -> Column:
    """Start and shift id as one number. A hash aggregate can hold that; a struct would need a sort."""
    start = F.col("start")
    seconds = F.unix_date(F.to_date(start)).cast("bigint") * 86400 + F.hour(start) * 3600 + F.minute(start) * 60
    micros = seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), start) * 1_000_000).cast("bigint")
    return micros.cast("decimal(18,0)") * F.lit(Decimal(2 * 10**19)) + F.col("shift_id").cast("decimal(19,0)")


def _history_counters(placed: DataFrame, by: list[str], counters: list[tuple[str, str]],
                      include_latest: bool, prefix: str) -> DataFrame:
    packed = F.lit(0)  # all flags of a row, one bit each
    for k, (_, flag) in enumerate(counters):
        packed = packed + F.shiftleft(F.col(flag), k)
    latest = F.max_by(packed, _order_key())
    aggs = []
    for k, (name, flag) in enumerate(counters):
        total = F.sum(F.col(flag)).cast("bigint")
        if not include_latest:
            total = total - F.shiftright(latest, k).bitwiseAND(F.lit(1))
        aggs.append(F.coalesce(total, F.lit(0)).cast("bigint").alias(f"{prefix}{name}"))
    return placed.groupBy(*by).agg(*aggs)


def _upcoming_counters(placed: DataFrame, by: list[str], counters: list[tuple[str, str]],
                       mode: str, prefix: str) -> DataFrame:
    if mode not in ("as_defined", "total"):
        raise ValueError("mode must be 'as_defined' or 'total'")
    aggs = []
    for name, flag in counters:
        if mode == "total":
            value = F.coalesce(F.sum(F.col(flag)), F.lit(0))
        else:
            # Sum over the rows after the worker's last row: there are none.
            total = F.sum(F.col(flag))
            value = F.coalesce(total - total, F.lit(0))
        aggs.append(value.cast("bigint").alias(f"{prefix}{name}"))
    return placed.groupBy(*by).agg(*aggs)


def worker_history(src: Sources, clock: Clock, include_latest: bool = False,
                   flags: DataFrame | None = None) -> DataFrame:
    """Per worker, counts of past shifts (start before the clock) with each outcome.

    By default the most recent past shift (latest by start, then shift id) is
    left out; ``include_latest=True`` counts all of them.
    """
    flags = flags if flags is not None else shift_event_flags(src.worker_log)
    placed = flags_with_start(flags, src).where(F.col("start") < clock.as_of)
    counted = _history_counters(placed, ["worker_id"], HISTORY_COUNTERS, include_latest,
                                "rv_int_running_")
    return counted.select(clock.ds.alias("ds"), F.col("worker_id").alias("id_worker_id"),
                          *[f"rv_int_running_{n}" for n, _ in HISTORY_COUNTERS])


def worker_history_changes(src: Sources, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every change of the workers' history counters from the morning of ``first_day`` to that of
    ``last_day``, as :mod:`shiftlens.sources.periods` stores them. The first day holds all workers.

    The counters of a morning are those of :func:`worker_history` at 00:00 from the log rows
    written until then. They only change on the day after a shift started or a log row was
    written, so one running sum per worker over these days gives all mornings at once."""
    changed = _counter_changes(src, ["worker_id"], HISTORY_COUNTERS, first_day, last_day)
    return changed.select(F.col("worker_id").alias("id_worker_id"), F.col("day").alias("valid_from"), F.lit(True).alias("present"), "state.*")


def history_on_mornings(src: Sources, wanted: DataFrame, by: list[str], counters: list[tuple[str, str]]) -> DataFrame:
    """History counters of the groups and days in ``wanted`` (columns ``by`` and ``day``), as they
    stood at 00:00 from the log rows written until then; NULL for a group without any past shift.

    A group has at most one change and one question a day, so however many log rows a worker
    has, the search for each day's latest change sorts no more than two rows a day."""
    changes = _counter_changes(src, by, counters, dt.date(1970, 1, 1), dt.date(9999, 1, 1))
    asked = wanted.select(*by, "day").distinct().select(*by, "day", F.lit(True).alias("asked"))
    both = changes.unionByName(asked, allowMissingColumns=True)
    upto = Window.partitionBy(*by).orderBy("day", F.col("asked").asc_nulls_first())
    found = both.withColumn("state", F.last("state", ignorenulls=True).over(upto)).where("asked")
    return found.select(*by, "day", "state.*")


def _counter_changes(src: Sources, by: list[str], counters: list[tuple[str, str]], first_day: dt.date,
                     last_day: dt.date) -> DataFrame:
    """The days on which the counters of a group (a worker, or a worker and business) change, with
    all counters as ``state``. Shifts without a known business are in no pair."""
    codes = {name: EVENT_CODES[flag.removeprefix("b_is_")] for name, flag in counters}
    kept = src.worker_log.where(F.col("shift_id").isNotNull() & (F.col("is_deleted") == 0))
    seen = kept.groupBy("worker_id", "shift_id").agg(
        F.min("created_at").alias("known_at"), *[F.min(F.when(F.col("event") == code, F.col("created_at"))).alias(name)
                                                 for name, code in codes.items()])

    def counts_from(ts: str) -> Column:
        day = F.greatest(F.date_add(F.to_date(ts), 1), F.date_add(F.to_date("start"), 1), F.lit(first_day))
        return F.when(F.col(ts).isNotNull(), day)

    paired = "business_id" in by
    known = F.col("start").isNotNull() & (F.col("business_id").isNotNull() if paired else F.lit(True))
    placed = flags_with_start(seen, src, with_business=paired).where(known).select(
        *by, "shift_id", "start", counts_from("known_at").alias("day_known"), *[counts_from(name).alias(name) for name in codes])
    shift = F.struct("start", "shift_id", *codes)
    days = F.array_compact(F.array_distinct(F.array("day_known", *codes)))
    daily = placed.withColumn("day", F.explode(days)).where(F.col("day") <= F.lit(last_day)).groupBy(*by, "day").agg(
        *[F.count(F.when(F.col(name) == F.col("day"), 1)).alias(f"new_{name}") for name in codes],
        F.max(F.when(F.col("day_known") == F.col("day"), shift)).alias("newest"))
    in_order = Window.partitionBy(*by).orderBy("day")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.withColumn("latest", F.max("newest").over(upto)).select(*by, "day", F.struct(*[
        (F.sum(f"new_{name}").over(upto) - F.coalesce((F.col("latest")[name] <= F.col("day")).cast("long"), F.lit(0))).alias(
            f"rv_int_running_{name}") for name in codes]).alias("state"))
    changed = totals.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.drop("before")


def worker_upcoming(src: Sources, clock: Clock, mode: str = "as_defined",
                    flags: DataFrame | None = None) -> DataFrame:
    """Per worker with future shifts (start after the clock), seven counters."""
    flags = flags if flags is not None else shift_event_flags(src.worker_log)
    placed = flags_with_start(flags, src).where(F.col("start") > clock.as_of)
    counted = _upcoming_counters(placed, ["worker_id"], UPCOMING_COUNTERS, mode,
                                 "rv_int_future_running_")
    return counted.select(clock.ds.alias("ds"), F.col("worker_id").alias("id_worker_id"),
                          *[f"rv_int_future_running_{n}" for n, _ in UPCOMING_COUNTERS])


def pair_history(src: Sources, clock: Clock, include_latest: bool = False,
                 flags: DataFrame | None = None) -> DataFrame:
    """Per worker and business, past assignments and unassignments, leaving out
    the pair's most recent past shift. Shifts without a known business drop out."""
    flags = flags if flags is not None else shift_event_flags(src.worker_log)
    placed = flags_with_start(flags, src, with_business=True).where(
        (F.col("start") < clock.as_of) & F.col("business_id").isNotNull())
    counted = _history_counters(placed, ["worker_id", "business_id"], PAIR_COUNTERS,
                                include_latest, "rv_int_running_")
    return _pair_output(counted, src, clock, "rv_int_running_")


def pair_upcoming(src: Sources, clock: Clock, mode: str = "as_defined",
                  flags: DataFrame | None = None) -> DataFrame:
    """Per worker and business with future shifts; a NULL business is its own pair."""
    flags = flags if flags is not None else shift_event_flags(src.worker_log)
    placed = flags_with_start(flags, src, with_business=True).where(F.col("start") > clock.as_of)
    counted = _upcoming_counters(placed, ["worker_id", "business_id"], PAIR_COUNTERS, mode,
                                 "rv_int_future_running_")
    return _pair_output(counted, src, clock, "rv_int_future_running_")


def _pair_output(counted: DataFrame, src: Sources, clock: Clock, prefix: str) -> DataFrame:
    regions = src.businesses.select(F.col("id").alias("business_id"), "region")
    out = counted.join(regions, "business_id", "left")
    return out.select(clock.ds.alias("ds"), F.col("worker_id").alias("id_worker_id"),
                      F.col("business_id").alias("id_business_id"),
                      F.coalesce(F.col("region"), F.lit(-1)).cast("int").alias("mc_business_region"),
                      *[f"{prefix}{n}" for n, _ in PAIR_COUNTERS])
