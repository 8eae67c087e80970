"""App clickstream jobs: worker ids from text, sessions, recency features and URL parts.

Session ids arrive already assigned, so sessions are a ``groupBy`` over
(calendar day, worker, session): a session crossing midnight is counted once
per day. The worker 4242 test account holds a large share of all events; every
job here is a partial aggregate, so such a key is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.clock import Clock
from shiftlens.config import DEFAULT_CONFIG, FeatureConfig
from shiftlens.functions.text import digits_to_integer, url_host, url_parameter, url_path
from shiftlens.operators.aggregate import bucket_label, recency_buckets, session_rollup
from shiftlens.operators.bitmaps import daily_bitmaps
from shiftlens.operators.shape import top_values

SESSION_MEASURES = ["num_sessions", "session_length_seconds", "num_event_types",
                    "num_unique_event_types", "num_unique_event_id"]


def app_user_ids(app_events: DataFrame) -> DataFrame:
    """Every event with its user id text and the worker id it names (NULL unless the
    trimmed text is digits only and fits in 64 bits)."""
    return app_events.select("event_id", "user_id", digits_to_integer("user_id").alias("worker_id"))


def worker_events(app_events: DataFrame) -> DataFrame:
    """Events that belong to a real session (positive id) of a known worker."""
    return (app_events.withColumn("worker_id", digits_to_integer("user_id"))
            .where((F.col("session_id") > 0) & F.col("worker_id").isNotNull()))


def active_worker_bitmaps(app_events: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Bitmaps of the workers with an event on each day, or on the one given, whose events alone are read."""
    events = app_events
    if day is not None:
        bounds = [F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in (day, day + dt.timedelta(days=1))]
        events = events.where((F.col("client_event_time") >= bounds[0]) & (F.col("client_event_time") < bounds[1]))
    workers = events.select(F.to_date("client_event_time").alias("day"), digits_to_integer("user_id").alias("worker_id"))
    return daily_bitmaps(workers, "day", "worker_id")


def app_session_rollup(app_events: DataFrame) -> DataFrame:
    """Per calendar day, worker and session over the whole clickstream."""
    rolled = session_rollup(worker_events(app_events), "worker_id", "session_id", "client_event_time")
    return rolled.select("event_day", "worker_id", "session_id", "session_start", "session_end",
                         "session_length_seconds", "num_event_types", "num_event_ids",
                         "num_unique_event_types", "num_unique_event_id")


def session_features(app_events: DataFrame, clock: Clock,
                     cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per worker, five activity measures summed into five disjoint recency buckets
    over the sessions of the last ``cfg.session_span_days`` days before today."""
    window = ((F.col("client_event_time") > clock.days_before_midnight(cfg.session_span_days)) &
              (F.col("client_event_time") < clock.midnight))
    sessions = session_rollup(worker_events(app_events.where(window)), "worker_id", "session_id",
                              "client_event_time")
    age = F.datediff(clock.today, F.to_date("session_start"))
    names = list(cfg.session_bucket_names)
    measures = {"num_sessions": F.lit(1), "session_length_seconds": F.col("session_length_seconds"),
                "num_event_types": F.col("num_event_types"),
                "num_unique_event_types": F.col("num_unique_event_types"),
                "num_unique_event_id": F.col("num_unique_event_id")}
    wide = recency_buckets(sessions, ["worker_id"], bucket_label(age, list(cfg.session_bucket_edges), names),
                           names, measures, name_format="rv_int_{bucket}_{measure}")
    ordered = [f"rv_int_{b}_{m}" for m in SESSION_MEASURES for b in names]
    return wide.select(clock.ds.alias("ds"), F.col("worker_id").alias("id_worker_id"), *ordered)


def session_recency_buckets(sessions: DataFrame, clock: Clock, edges: list[int] = (1, 3, 7, 30)) -> DataFrame:
    """Per worker and disjoint age bucket (b1 up to b<n+1>) of sessions started
    before today: sessions, seconds and event counts."""
    names = [f"b{i}" for i in range(1, len(edges) + 2)]
    age = F.datediff(clock.today, F.to_date("session_start"))
    kept = sessions.where(F.col("session_start") < clock.midnight)
    return (kept.withColumn("bucket", bucket_label(age, list(edges), names))
            .groupBy("worker_id", "bucket")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("session_length_seconds").cast("bigint").alias("seconds"),
                 F.sum("num_event_types").cast("bigint").alias("event_types")))


def app_url_parts(app_events: DataFrame, params: tuple[str, ...] = ("id", "ref")) -> DataFrame:
    """Host, path and chosen query parameters of every page URL (plain string rules)."""
    e = app_events.where(F.col("page_url").isNotNull())
    return e.select("event_id", "page_url", url_host("page_url").alias("host"),
                    url_path("page_url").alias("path"),
                    *[url_parameter("page_url", p).alias(f"param_{p}") for p in params])


def approx_daily_active_users(app_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct user-id texts per calendar day (HyperLogLog++, relative
    standard deviation ``rsd``); a sketch per day instead of a distinct set."""
    return (app_events.groupBy(F.to_date("client_event_time").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users")))


def top_event_types(app_events: DataFrame, max_records: int | None = None) -> DataFrame:
    """Event types by frequency (ties by name), optionally limited, with a 1-based rank."""
    return top_values(app_events, "event_type", max_records).select("event_type", "n", "rank")


def activity_days(app_events: DataFrame) -> DataFrame:
    return app_events.select(F.to_date("client_event_time").alias("day")).distinct()


def check_activity_day_gaps(app_events: DataFrame) -> DataFrame:
    """Days of activity that do not follow the previous active day by one day.

    The distinct days are few (one row per calendar day), so one ordered window
    over them is bounded by the calendar, not by the events."""
    from shiftlens.operators.checks import check_sequential
    return check_sequential(activity_days(app_events), "day", interval=1, part="day",
                            previous_name="previous_day")


def check_app_event_recency(app_events: DataFrame, clock: Clock, interval_days: int = 1) -> DataFrame:
    """One row (newest event, threshold) if the newest client event is older than
    ``interval_days`` before the clock; no row otherwise or when empty."""
    from shiftlens.operators.checks import check_recency
    return check_recency(app_events, "client_event_time", clock.as_of, "day", interval_days)
