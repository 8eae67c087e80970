"""One entry point per named job: ``job(spark, root, **params) -> DataFrame``.

``root`` is the folder holding the source tables as ``<name>.parquet``. Jobs
that publish tables write them under the session's shared folder (see
:func:`shiftlens.session.shared_dir`) and return what was written.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.clock import DEFAULT_AS_OF, Clock, month_starts
from shiftlens.operators import bitmaps, ordering
from shiftlens.operators.checks import rule_report
from shiftlens.operators.shape import frequent_values
from shiftlens.plans import assignments, bookings, business, clickstream, drift, events, feed, ingest, places, profile, quality, reports, vectors
from shiftlens.session import new_run_token, shared_dir
from shiftlens.sources import periods, sinks
from shiftlens.sources.refresh import refresh
from shiftlens.sources.tables import Sources, source_row_counts

log = logging.getLogger(__name__)


def _ctx(spark: SparkSession, root: str, as_of) -> tuple[Sources, Clock]:
    return Sources(spark, root), Clock.at(as_of)


# --- worker event log --------------------------------------------------------------

def shift_event_flags(spark: SparkSession, root: str) -> DataFrame:
    """Worker log rolled up to one row per worker and shift with outcome flags."""
    return events.shift_event_flags(Sources(spark, root).worker_log)


def worker_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Past-shift outcome counters per worker, without the latest past shift."""
    src, clock = _ctx(spark, root, as_of)
    return events.worker_history(src, clock)


def worker_history_with_latest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Past-shift outcome counters per worker over all past shifts."""
    src, clock = _ctx(spark, root, as_of)
    return events.worker_history(src, clock, include_latest=True)


def worker_upcoming(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upcoming-shift counters per worker as originally defined (always 0)."""
    src, clock = _ctx(spark, root, as_of)
    return events.worker_upcoming(src, clock, mode="as_defined")


def worker_upcoming_total(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counts of all future shifts per worker with each outcome."""
    src, clock = _ctx(spark, root, as_of)
    return events.worker_upcoming(src, clock, mode="total")


def pair_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Past assignments and unassignments per worker and business."""
    src, clock = _ctx(spark, root, as_of)
    return events.pair_history(src, clock)


def pair_upcoming(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upcoming pair counters as originally defined (always 0)."""
    src, clock = _ctx(spark, root, as_of)
    return events.pair_upcoming(src, clock, mode="as_defined")


def pair_upcoming_total(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counts of all future shifts per worker and business."""
    src, clock = _ctx(spark, root, as_of)
    return events.pair_upcoming(src, clock, mode="total")


# --- worker profile, quiz, experience ------------------------------------------------

def worker_profile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profile flags, days since activity and tier milestones per worker with a status."""
    src, clock = _ctx(spark, root, as_of)
    return profile.worker_profile(src, clock)


def quiz_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quiz attempts, passes and recency per worker."""
    src, clock = _ctx(spark, root, as_of)
    return profile.quiz_features(src, clock)


def experience_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counts and months of self-reported experience per worker."""
    src, clock = _ctx(spark, root, as_of)
    return profile.experience_features(src, clock)


def level_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Per worker and tier level: times reached, first and last time."""
    return profile.level_milestones(Sources(spark, root).level_log)


def worker_history_months(spark: SparkSession, root: str, first_clock="2025-02-01", last_clock="2026-04-01",
                          full_refresh: bool = True, target: str | None = None) -> DataFrame:
    """Worker history counters as they stood at the start of each month, from the log
    rows written until then. Months are loaded one at a time; without
    ``full_refresh`` a run goes on where an earlier one stopped."""
    src = Sources(spark, root)

    def as_it_stood(clock: Clock) -> DataFrame:
        log = src.worker_log.where(F.col("created_at") < clock.as_of)
        return events.worker_history(src, clock, flags=events.shift_event_flags(log))

    return sinks.dated_backfill(as_it_stood, target or f"{shared_dir(spark)}/worker_history_months",
                                month_starts(first_clock, last_clock), spark, full_refresh)


def worker_history_periods(spark: SparkSession, root: str, first_day="2025-02-01", last_day="2026-04-01",
                           full_refresh: bool = True, target: str | None = None) -> DataFrame:
    """Worker history counters of every morning, stored as periods in which they stay the same.

    A full refresh stores all mornings before the last in one pass. Then, as in a daily run,
    the last one is added, or without ``full_refresh`` all that follow the stored ones."""
    src = Sources(spark, root)
    target = target or f"{shared_dir(spark)}/worker_history_periods"
    first, last = Clock.at(first_day).today_value, Clock.at(last_day).today_value
    keys = ["id_worker_id"]

    def morning(day: dt.date) -> DataFrame:
        clock = Clock.at(day)
        log = src.worker_log.where(F.col("created_at") < clock.as_of)
        return events.worker_history(src, clock, flags=events.shift_event_flags(log)).drop("ds")

    if full_refresh or sinks.current_version_path(spark, target) is None:
        done = max(first, last - dt.timedelta(days=1))
        periods.start_changes(events.worker_history_changes(src, first, done), target, done)
    else:
        done = periods.last_stored_day(spark, target) or first - dt.timedelta(days=1)
    for n in range((last - done).days):
        day = done + dt.timedelta(days=n + 1)
        periods.add_day(morning(day), target, keys, day)
    return periods.read_periods(target, morning(last), keys)


# --- clickstream ----------------------------------------------------------------------

def app_user_id_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Clickstream user id text to integer worker ids."""
    return clickstream.app_user_ids(Sources(spark, root).app_events)


def app_session_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per day, worker and session rollup of the whole clickstream."""
    return clickstream.app_session_rollup(Sources(spark, root).app_events)


def session_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Five app-activity measures in five recency buckets per worker."""
    src, clock = _ctx(spark, root, as_of)
    return clickstream.session_features(src.app_events, clock)


def session_recency_buckets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            edges=(1, 3, 7, 30)) -> DataFrame:
    """Session rollup summed per worker and disjoint recency bucket."""
    src, clock = _ctx(spark, root, as_of)
    return clickstream.session_recency_buckets(clickstream.app_session_rollup(src.app_events), clock, edges)


def app_url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and chosen parameters of page URLs."""
    return clickstream.app_url_parts(Sources(spark, root).app_events)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per day."""
    return clickstream.approx_daily_active_users(Sources(spark, root).app_events)


ACTIVE_SPANS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}


def rolling_active_workers(spark: SparkSession, root: str, day=None, target: str | None = None) -> DataFrame:
    """Distinct active workers per day, and in the 7 and 28 days that end with it.

    Without ``day`` all days are summarised anew. With it, as in a daily run, only that
    day's events are read and its stored summary is replaced, which also brings in events
    that arrived late; the result then starts at that day."""
    src = Sources(spark, root)
    target = target or f"{shared_dir(spark)}/active_workers"
    if day is None:
        path = sinks.publish_version(clickstream.active_worker_bitmaps(src.app_events), target, partition_by="day")
    else:
        day = Clock.at(day).today_value
        path = sinks.current_version_path(spark, target)
        (clickstream.active_worker_bitmaps(src.app_events, day).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    stored = spark.read.schema(bitmaps.BITMAPS).parquet(path)
    return bitmaps.rolling_distinct(stored, ACTIVE_SPANS, day)


def top_event_types(spark: SparkSession, root: str, max_records: int | None = None) -> DataFrame:
    """Event types by frequency with their rank."""
    return clickstream.top_event_types(Sources(spark, root).app_events, max_records)


def top_page_urls(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The most visited page urls, each with its own parameters, by number of events."""
    return frequent_values(Sources(spark, root).app_events, "page_url", k)


def check_activity_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Activity days that do not follow the previous one by a day."""
    return clickstream.check_activity_day_gaps(Sources(spark, root).app_events)


def check_app_event_recency(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            interval_days: int = 1) -> DataFrame:
    """Stale-clickstream check against the clock."""
    src, clock = _ctx(spark, root, as_of)
    return clickstream.check_app_event_recency(src.app_events, clock, interval_days)


# --- business features ----------------------------------------------------------------

def shift_facts_flat(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per shift with its lookups."""
    return business.shift_facts_flat(Sources(spark, root))


def business_shift_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per business, company and type: volume, fill, ratings and rates."""
    src, clock = _ctx(spark, root, as_of)
    return business.business_shift_summary(src, clock)


def business_cancellations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Past cancelled shifts per business."""
    src, clock = _ctx(spark, root, as_of)
    return business.business_cancellations(src, clock)


def company_tenure(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First filled shift date and tenure labels per company."""
    src, clock = _ctx(spark, root, as_of)
    return business.company_tenure(src, clock)


def company_sector(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hospitality or Light Industrial per company."""
    src, clock = _ctx(spark, root, as_of)
    return business.company_sector(src, clock)


def business_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The business feature vector for one clock."""
    src, clock = _ctx(spark, root, as_of)
    return business.business_features(src, clock)


# --- fill rate --------------------------------------------------------------------

def group_demand_counts(spark: SparkSession, root: str) -> DataFrame:
    """Seats requested, filled and cancelled per shift group, with labels."""
    src = Sources(spark, root)
    return bookings.group_demand_counts(business.shift_facts_flat(src), src.companies)


def competing_demand(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the same region, position and week posted earlier."""
    return bookings.competing_demand(Sources(spark, root))


def shift_group_demand(spark: SparkSession, root: str) -> DataFrame:
    """The fill-rate training row per shift group."""
    return bookings.shift_group_demand(Sources(spark, root))


def booking_cancel_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Bookings paired with same-rank cancellations and the urgent label."""
    return bookings.booking_cancel_pairs(Sources(spark, root))


def run_stager(spark: SparkSession, label: str):
    """A ``stage(name, frame)`` function that writes each frame once as a table under a
    new folder of this run in the shared storage and returns it read back."""
    folder = f"{shared_dir(spark)}/runs/{label}-{new_run_token()}"

    def stage(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return stage


def booking_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The late-cancel training table. The booking log rows, shift starts and
    booking pairs are written once under the run folder and read by every step."""
    src, clock = _ctx(spark, root, as_of)
    return bookings.booking_history(src, clock, stage=run_stager(spark, "booking_history"))


def completed_shifts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                     target: str | None = None) -> DataFrame:
    """Started, uncancelled shifts with length and rank, published as a table."""
    src, clock = _ctx(spark, root, as_of)
    target = target or f"{shared_dir(spark)}/completed_shifts"
    return sinks.publish_table(bookings.completed_shifts(src, clock), target)


def booking_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Same-day and four-week booking cadence per booking."""
    return bookings.booking_cadence(bookings.booking_cancel_pairs(Sources(spark, root)))


def commute_distance(spark: SparkSession, root: str) -> DataFrame:
    """Home-to-business miles per shift and booking worker."""
    src = Sources(spark, root)
    return bookings.commute_distance(bookings.booking_cancel_pairs(src), src)


def commute_distance_swapped_axes(spark: SparkSession, root: str) -> DataFrame:
    """Commute miles with latitude and longitude in swapped roles, as first specified."""
    src = Sources(spark, root)
    return bookings.commute_distance(bookings.booking_cancel_pairs(src), src, axis_order="swapped")


def business_centre_distance(spark: SparkSession, root: str) -> DataFrame:
    """Miles from each business place to its region's centre."""
    return bookings.business_centre_distance(Sources(spark, root))


def workload_style(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenure and workload label per booking."""
    src, clock = _ctx(spark, root, as_of)
    return bookings.workload_style(bookings.booking_cancel_pairs(src), bookings.completed_rows(src, clock))


def booking_feature_table(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Every booking with its history, cadence, commute and workload style, published as a table."""
    src, clock = _ctx(spark, root, as_of)
    features = bookings.booking_features(src, clock, stage=run_stager(spark, "booking_features"))
    return sinks.publish_table(features, target or f"{shared_dir(spark)}/booking_features")


# --- assignments and calendars -----------------------------------------------------------

def assignment_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's assignments with pay, duration, lead time and local start."""
    src, clock = _ctx(spark, root, as_of)
    return assignments.assignment_features(src, clock)


def assignment_training_set(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Every past assignment with what was known that morning and its outcome, published as a table."""
    src, clock = _ctx(spark, root, as_of)
    return sinks.publish_table(assignments.assignment_training_set(src, clock), target or f"{shared_dir(spark)}/assignment_training_set")


def assignment_lead_periods(spark: SparkSession, root: str) -> DataFrame:
    """Calendar boundaries from assignment to shift start in five units."""
    return assignments.assignment_lead_periods(Sources(spark, root))


def local_shift_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Local and UTC calendar fields per shift group."""
    return assignments.local_shift_calendar(Sources(spark, root))


# --- table helpers --------------------------------------------------------------------

def typed_source_read(spark: SparkSession, root: str) -> DataFrame:
    """Every source table read with its declared schema, with its row count."""
    return source_row_counts(spark, root)


def pay_rate_buckets(spark: SparkSession, root: str, lo: float = 10.0, hi: float = 50.0,
                     n: int = 8) -> DataFrame:
    """Histogram of applicant pay rates."""
    return reports.pay_rate_buckets(Sources(spark, root).shifts, lo, hi, n)


def approx_rate_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of pay rate per region."""
    return reports.approx_rate_percentiles(Sources(spark, root))


def event_code_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per worker, undeleted log rows per known event code."""
    return reports.event_code_pivot(Sources(spark, root).worker_log)


def worker_features_long(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Worker history features in long form."""
    src, clock = _ctx(spark, root, as_of)
    return reports.features_long(events.worker_history(src, clock), ["ds", "id_worker_id"])


def shift_event_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate key per worker-log row."""
    return reports.shift_event_keys(Sources(spark, root).worker_log)


def blank_to_null_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Work experience with empty strings as NULL."""
    from shiftlens.functions.text import blank_to_null
    return blank_to_null(Sources(spark, root).work_experience)


def worker_geocode_points(spark: SparkSession, root: str) -> DataFrame:
    """Worker home geocodes as two 32-bit coordinates."""
    return reports.worker_geocode_points(Sources(spark, root).workers)


def worker_nearest_region(spark: SparkSession, root: str) -> DataFrame:
    """The region centre nearest to each worker's home."""
    return reports.worker_nearest_region(Sources(spark, root))


def zip_five_mile_links(spark: SparkSession, root: str, miles: float = 5.0, target: str | None = None) -> DataFrame:
    """Zips whose centres lie within five miles, published as a table. :func:`nearby_supply`
    takes it as its ``zip_edges``."""
    src = Sources(spark, root)
    return sinks.publish_table(places.zip_links(src.workers, src.businesses, miles), target or f"{shared_dir(spark)}/zip_five_mile_links")


def region_month_report(spark: SparkSession, root: str) -> DataFrame:
    """Seats, fill rate and billed amount per region and month."""
    return reports.region_month_report(Sources(spark, root))


def log_date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every log day with the rows created that day."""
    return reports.log_date_spine(Sources(spark, root).worker_log)


def number_series(spark: SparkSession, root: str) -> DataFrame:
    """1 to the largest number of shifts in one group."""
    return reports.number_series(spark, reports.largest_group_size(Sources(spark, root).shifts))


# --- data checks ----------------------------------------------------------------------

# Rules that single rows of the source tables should meet: name, table, expression.
SOURCE_RULES = [
    ("log_on_time", "worker_log", "created_at <= recorded_at + interval 24 hours"),
    ("shift_ends_last", "shifts", "actual_ends_at >= actual_starts_at"),
    ("cancel_after_booking", "bookings", "cancelled_at >= booked_at"),
    ("login_after_signup", "workers", "last_login >= date_created"),
    ("edit_after_entry", "work_experience", "date_modified >= date_created"),
    ("event_on_time", "app_events", "server_received_at <= client_event_time + interval 24 hours"),
]


def source_rule_checks(spark: SparkSession, root: str, rules: list[tuple[str, str, str]] = SOURCE_RULES) -> DataFrame:
    """How many rows of the source tables break each rule."""
    src = Sources(spark, root)
    return rule_report({table: src.table(table) for _, table, _ in rules}, rules)


def check_overlapping_shifts(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_overlapping_shifts(Sources(spark, root).shifts)


def check_shift_times(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_shift_times(Sources(spark, root).shift_groups)


def check_geocode_share(spark: SparkSession, root: str, at_least: float = 0.95,
                        at_most: float = 1.0) -> DataFrame:
    return quality.check_geocode_share(Sources(spark, root).workers, at_least, at_most)


def check_log_id_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_log_id_unique(Sources(spark, root).worker_log)


def check_rejected_levels(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rejected_levels(Sources(spark, root).level_log)


def check_event_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_event_codes(Sources(spark, root).worker_log)


def check_rating_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rating_range(Sources(spark, root).shifts)


def check_log_shift_links(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return quality.check_log_shift_links(src.worker_log, src.shifts)


def check_booking_cardinality(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return quality.check_booking_cardinality(src.worker_log, src.shifts)


def check_feature_health(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Not-empty and not-constant checks of the worker history counters."""
    src, clock = _ctx(spark, root, as_of)
    history = events.worker_history(src, clock)
    return quality.check_feature_health(history, [c for c in history.columns if c.startswith("rv_")])


def feature_drift_report(spark: SparkSession, root: str, as_of_a="2026-02-15 12:00:00", as_of_b=DEFAULT_AS_OF) -> DataFrame:
    """Each numeric worker feature compared between two clocks."""
    src = Sources(spark, root)
    stage = run_stager(spark, "feature_drift")
    flags = stage("flags", events.shift_event_flags(src.worker_log))
    builders = {"worker_history": lambda clock: events.worker_history(src, clock, flags=flags),
                "session_features": lambda clock: clickstream.session_features(src.app_events, clock),
                "quiz_features": lambda clock: profile.quiz_features(src, clock),
                "experience_features": lambda clock: profile.experience_features(src, clock)}
    return drift.feature_drift([(name, stage(f"{name}_a", build(Clock.at(as_of_a))), stage(f"{name}_b", build(Clock.at(as_of_b))))
                                for name, build in builders.items()], stage)


def check_vector_rowcount(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          run_id: str = "check") -> DataFrame:
    """The worker vector's row count against active and all workers."""
    src, clock = _ctx(spark, root, as_of)
    vector = vectors.worker_vector(vectors.worker_parts(src, clock), clock, run_id)
    return quality.check_vector_rowcount(vector, src.workers)


def feature_sets(src: Sources, clock: Clock, flags: DataFrame | None = None) -> list:
    """(name, frame, key, not-null columns) of every checked feature set."""
    flags = flags if flags is not None else events.shift_event_flags(src.worker_log)
    w = ["id_worker_id"]
    pair = ["id_worker_id", "id_business_id"]
    return [
        ("worker_history", events.worker_history(src, clock, flags=flags), w, None),
        ("worker_upcoming", events.worker_upcoming(src, clock, flags=flags), w, None),
        ("worker_profile", profile.worker_profile(src, clock), w, None),
        ("quiz_features", profile.quiz_features(src, clock), w, None),
        ("experience_features", profile.experience_features(src, clock), w, None),
        ("session_features", clickstream.session_features(src.app_events, clock), w, None),
        ("pair_history", events.pair_history(src, clock, flags=flags), pair, ["id_worker_id"]),
        ("pair_upcoming", events.pair_upcoming(src, clock, flags=flags), pair, ["id_worker_id"]),
        ("assignment_features", assignments.assignment_features(src, clock),
         ["id_worker_id", "id_shift_id", "ts_event_recorded_at"], None),
        ("shift_event_flags", flags, ["worker_id", "shift_id"], None),
    ]


def feature_contract_checks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Key checks of every feature set as one table of failure counts."""
    src, clock = _ctx(spark, root, as_of)
    return quality.feature_contract_checks(feature_sets(src, clock))


def double_booked_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of shifts that one worker holds at the same time."""
    src = Sources(spark, root)
    return bookings.double_booked_shifts(src.shifts, src.shift_groups)


# --- snapshots and the daily run ---------------------------------------------------------

def _snapshots_root(spark: SparkSession, root_dir: str | None) -> str:
    return (root_dir or f"{shared_dir(spark)}/snapshots").rstrip("/")


def worker_vector_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, run_id: str | None = None,
                           snapshots: str | None = None, export_root: str | None = None) -> DataFrame:
    """Append the worker vector of one clock as a run-stamped snapshot, export the run
    and return the stored rows of this run."""
    src, clock = _ctx(spark, root, as_of)
    run_id = run_id or new_run_token()
    table = f"{_snapshots_root(spark, snapshots)}/worker_vector"
    vector = vectors.worker_vector(vectors.worker_parts(src, clock), clock, run_id)
    sinks.snapshot_append(vector, table)
    return _stored_run(spark, table, "worker_vector", run_id, export_root, clock, vector)


def business_vector_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, run_id: str | None = None,
                             snapshots: str | None = None, export_root: str | None = None) -> DataFrame:
    """Append the business vector of one clock as a snapshot, export it, return this run's rows."""
    src, clock = _ctx(spark, root, as_of)
    run_id = run_id or new_run_token()
    table = f"{_snapshots_root(spark, snapshots)}/business_vector"
    vector = vectors.business_vector(business.business_features(src, clock), clock, run_id)
    sinks.snapshot_append(vector, table)
    return _stored_run(spark, table, "business_vector", run_id, export_root, clock, vector)


def pair_vector_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, run_id: str | None = None,
                         snapshots: str | None = None, export_root: str | None = None) -> DataFrame:
    """Append the worker-business vector of one clock as a snapshot, export it, return this run's rows."""
    src, clock = _ctx(spark, root, as_of)
    run_id = run_id or new_run_token()
    flags = events.shift_event_flags(src.worker_log)
    vector = vectors.pair_vector(events.pair_history(src, clock, flags=flags),
                                 events.pair_upcoming(src, clock, flags=flags), clock, run_id)
    table = f"{_snapshots_root(spark, snapshots)}/pair_vector"
    sinks.snapshot_append(vector, table)
    return _stored_run(spark, table, "pair_vector", run_id, export_root, clock, vector)


def _stored_run(spark: SparkSession, table: str, name: str, run_id: str, export_root: str | None,
                clock: Clock, vector: DataFrame | None = None) -> DataFrame:
    """Read back only this run's partition (its footers, not every stored run's) and export it."""
    stored = sinks.read_snapshot_run(spark, table, clock.ds_value, run_id,
                                     schema=vector.schema if vector is not None else None)
    sinks.export_snapshot(stored, export_root or f"{shared_dir(spark)}/exports", name, run_id)
    return stored


def daily_feature_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, run_id: str | None = None,
                      snapshots: str | None = None, export_root: str | None = None) -> DataFrame:
    """The daily run: build every feature set for one clock, check their keys, append
    and export the worker, business and pair snapshots.

    Each feature set is computed once and written as a table under this run's
    folder in the shared storage (the worker-log rollup first, since four sets
    read it); the key checks and the three snapshots then read those tables, so
    nothing is computed twice, lineage stays short and a lost executor only
    repeats the table being written. Returns one row per snapshot (item, kind,
    value) with its row count, plus one row per failing key check."""
    src, clock = _ctx(spark, root, as_of)
    run_id = run_id or new_run_token()
    staging = f"{shared_dir(spark)}/runs/{run_id}-{new_run_token()}"

    def staged(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")
        return spark.read.parquet(f"{staging}/{name}")

    flags = staged("shift_event_flags", events.shift_event_flags(src.worker_log))
    sets = [(name, df if name == "shift_event_flags" else staged(name, df), keys, not_null)
            for name, df, keys, not_null in feature_sets(src, clock, flags)]
    by_name = {name: df for name, df, _, _ in sets}
    parts = vectors.WorkerParts(
        sessions=by_name["session_features"], upcoming=by_name["worker_upcoming"],
        history=by_name["worker_history"], profile=by_name["worker_profile"],
        quiz=by_name["quiz_features"], experience=by_name["experience_features"])
    checks = quality.feature_contract_checks(sets)
    failing = checks.where(~F.col("passed")).select(
        F.concat_ws(":", "feature_set", "check_name").alias("item"), F.lit("failed_check").alias("kind"),
        F.col("failures").alias("value"))
    outputs = {
        "worker_vector": vectors.worker_vector(parts, clock, run_id),
        "business_vector": vectors.business_vector(business.business_features(src, clock), clock, run_id),
        "pair_vector": vectors.pair_vector(by_name["pair_history"], by_name["pair_upcoming"], clock, run_id),
    }
    base = _snapshots_root(spark, snapshots)
    export_root = export_root or f"{shared_dir(spark)}/exports"
    written = None
    for name, vector in outputs.items():
        table = f"{base}/{name}"
        sinks.snapshot_append(vector, table)
        stored = _stored_run(spark, table, name, run_id, export_root, clock, vector)
        part = stored.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(name).alias("item"), F.lit("snapshot_rows").alias("kind"), "value")
        written = part if written is None else written.unionByName(part)
    return written.unionByName(failing)


def snapshot_diff(spark: SparkSession, root: str, as_of_a=DEFAULT_AS_OF, as_of_b="2026-03-16 12:00:00"
                  ) -> DataFrame:
    """Rows of the worker vector present at only one of two clocks (key and features
    compared, NULL matching NULL, duplicates ignored). The failure count, differing
    rows plus the absolute difference of the two sides' row counts, is logged."""
    from shiftlens.operators.checks import check_equality, equality_failures
    src = Sources(spark, root)
    stage = run_stager(spark, "snapshot_diff")
    flags = stage("flags", events.shift_event_flags(src.worker_log))
    a, b = (stage(name, vectors.worker_vector(vectors.worker_parts(src, clock, flags=flags), clock, name))
            for name, clock in (("a", Clock.at(as_of_a)), ("b", Clock.at(as_of_b))))
    diff = stage("diff", check_equality(a, b, [c for c in a.columns if c not in ("date", "invocation_uuid")]))
    log.info("snapshot comparison: %d failures", equality_failures(a, b, diff))
    return diff.select("which_diff", "key")


# --- storage jobs ------------------------------------------------------------------------

def compact_worker_log(spark: SparkSession, root: str, table_dir: str | None = None,
                       target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite the worker log into files of about ``target_file_bytes``, each sorted by
    worker, time and id, publish it as the table's new version and refresh its
    statistics. Returns the rewritten rows."""
    src = Sources(spark, root)
    table_dir = table_dir or f"{shared_dir(spark)}/worker_log_compacted"
    from shiftlens.sources.tables import table_path
    size = sinks.folder_size(spark, table_path(root, "worker_log"))
    return sinks.compact_table(src.worker_log, table_dir, ["worker_id", "created_at", "id"], size,
                               target_file_bytes, table_name="worker_log_compacted")


# Tables stored by worker: name of the stored copy, source table, its worker column.
KEYED_TABLES = [("log_by_worker", "worker_log", "worker_id"), ("bookings_by_worker", "bookings", "worker_id"),
                ("quizzes_by_worker", "quiz_scores", "user_id"), ("tiers_by_worker", "level_log", "worker_id")]


def worker_keyed_store(spark: SparkSession, root: str, buckets: int = 32, target: str | None = None) -> DataFrame:
    """Store the worker log, bookings, quizzes and tier changes laid out by worker, and count
    from the stored copies what each worker has."""
    src = Sources(spark, root)
    target = target or f"{shared_dir(spark)}/by_worker"
    stored = [sinks.publish_keyed(src.table(table), name, target, key, buckets) for name, table, key in KEYED_TABLES]
    return reports.worker_totals(src.workers, [(table, key) for table, (_, _, key) in zip(stored, KEYED_TABLES)])


def table_layout_profile(spark: SparkSession, root: str, sort_key=("worker_id", "created_at", "id")) -> DataFrame:
    """File layout of the stored worker log."""
    from shiftlens.sources.tables import table_path
    return sinks.table_layout_profile(spark, table_path(root, "worker_log"), list(sort_key))


def worker_log_backfill(spark: SparkSession, root: str, start=None, stop=None, full_refresh: bool = True,
                        target: str | None = None) -> DataFrame:
    """Load the worker log into a target one week at a time, resuming after the
    target's newest created_at. Without bounds, the log's own first and last
    days (widened by a day) are used. Returns the target's rows."""
    src = Sources(spark, root)
    log = src.worker_log
    if start is None or stop is None:
        row = log.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")).first()
        if row["lo"] is None:
            # an empty log: load nothing, but leave an empty target behind
            row = {"lo": dt.datetime(1970, 1, 2), "hi": dt.datetime(1970, 1, 1)}
        start = start or dt.datetime.combine(row["lo"].date(), dt.time()) - dt.timedelta(days=1)
        stop = stop or dt.datetime.combine(row["hi"].date(), dt.time()) + dt.timedelta(days=2)
    start, stop = Clock.at(start).as_of_value, Clock.at(stop).as_of_value
    target = target or f"{shared_dir(spark)}/worker_log_backfill"
    sinks.period_backfill(lambda lo, hi: sinks.between_bounds(log, "created_at", lo, hi), target, "created_at",
                          start, stop, spark, "week", full_refresh)
    return sinks.read_version(spark, target)


def worker_log_refresh(spark: SparkSession, root: str, clock_a="2026-02-15 12:00:00", clock_b=DEFAULT_AS_OF,
                       full_refresh: bool = True, target: str | None = None) -> DataFrame:
    """Bring a stored monthly copy of the worker log from one clock to a later one, loading
    only months whose rows changed. Without ``full_refresh`` the stored copy is taken as it is."""
    log = Sources(spark, root).worker_log
    target = target or f"{shared_dir(spark)}/worker_log_months"
    if full_refresh:
        refresh(log.where(F.col("created_at") < Clock.at(clock_a).as_of), target, "recorded_at", full_refresh=True)
    months = refresh(log.where(F.col("created_at") < Clock.at(clock_b).as_of), target, "recorded_at")
    return months.withColumnRenamed("period", "month")


def worker_activity_feed(spark: SparkSession, root: str, rows_per_file: int = 2_000_000, target: str | None = None) -> DataFrame:
    """What workers did across all logs, numbered in time order and published as a table whose
    files follow the numbers."""
    numbered = ordering.numbered(feed.worker_activity(Sources(spark, root)), feed.FEED_ORDER, "seq", run_stager(spark, "worker_activity"))
    return sinks.publish_table(ordering.in_files(run_stager(spark, "worker_activity")("numbered", numbered), "seq", rows_per_file),
                               target or f"{shared_dir(spark)}/worker_activity_feed")


def delimited_export(spark: SparkSession, root: str, where: str | None = "is_cancelled = 0",
                     delimiter: str = ",", header: bool = False, null_as: str = "", escape: bool = True,
                     max_file_bytes: int = 1024 * 1024, path: str | None = None) -> DataFrame:
    """Export shifts meeting ``where`` as delimited text and return the exported lines."""
    path = path or f"{shared_dir(spark)}/exports/shifts-{new_run_token()}"
    sinks.export_table(Sources(spark, root).shifts, path, where=where, delimiter=delimiter, header=header,
                       null_as=null_as, escape=escape, max_file_bytes=max_file_bytes, manifest=True)
    return spark.read.text(path).select(F.col("value").alias("line"))


def worker_log_validated_ingest(spark: SparkSession, root: str, clean: str | None = None,
                                quarantine: str | None = None) -> DataFrame:
    """Distinct worker-log rows split into a clean table and a quarantine with reasons."""
    src = Sources(spark, root)
    base = shared_dir(spark)
    return ingest.split_valid(ingest.label_worker_log(src.worker_log, src.shifts), clean or f"{base}/worker_log_clean",
                              quarantine or f"{base}/worker_log_quarantine")


def work_experience_validated_ingest(spark: SparkSession, root: str, clean: str | None = None,
                                     quarantine: str | None = None) -> DataFrame:
    """Self-reported jobs with typed months, years and flags, split like the worker log."""
    base = shared_dir(spark)
    return ingest.split_valid(ingest.label_work_experience(Sources(spark, root).work_experience),
                              clean or f"{base}/work_experience_clean", quarantine or f"{base}/work_experience_quarantine")


def urgent_defect_model(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Train the urgent late-cancellation classifier and return its held-out metrics."""
    from shiftlens.plans.model import train_urgent_defect_model
    src, clock = _ctx(spark, root, as_of)
    _, metrics, _ = train_urgent_defect_model(src, clock, stage=run_stager(spark, "urgent_defect_model"))
    return metrics


def nearby_supply(spark: SparkSession, root: str, groups: DataFrame, zip_edges: DataFrame) -> DataFrame:
    """Distinct nearby workers signed up before each training row's creation time.
    ``groups`` holds (business_id, shift_group_id, created_at) training rows and
    ``zip_edges`` the (zipcode, zipcode_5mi) adjacency table."""
    return bookings.nearby_supply(groups, zip_edges, Sources(spark, root))
