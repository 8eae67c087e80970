"""Fill-rate jobs: shift-group demand, bookings with their cancellations, the
worker's record at booking time, booking cadence, commute distance, workload
style and nearby worker supply.

Every "strictly before" lookup here is a point-in-time join written as an
ordered union and a running aggregate (:mod:`shiftlens.operators.joins`), so
no job pairs each booking with every earlier row of the same worker. The
running windows are split by calendar day, so a worker or a region holding a
large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.clock import Clock
from shiftlens.config import DEFAULT_CONFIG, URGENT_HOURS, FeatureConfig
from shiftlens.functions.dates import day_of_week, elapsed
from shiftlens.functions.geo import geocode_part, sphere_miles
from shiftlens.operators.joins import (
    earlier_peers, interval_overlap_sums, neighbour_count, prior_aggregate, prior_excluding,
    trailing_day_totals, valid_from_lookup)
from shiftlens.operators.proximity import overlapping_pairs
from shiftlens.operators.shape import rule_labels, threshold_band
from shiftlens.operators.windows import Measure, sequence_rank
from shiftlens.plans.business import shift_facts_flat
from shiftlens.sources.tables import Sources

DEFECT_CODES = [15, 26, 43]


def _day(col: str):
    return F.to_date(F.col(col))


# --- shift-group demand ---------------------------------------------------------------

def _group_measures(flat: DataFrame, companies: DataFrame, extra: list | None = None) -> DataFrame:
    comp = companies.select(F.col("id").alias("company_id"), "has_enabled_position_rate",
                            "business_type_reference")
    rows = flat.join(comp, "company_id", "left")
    started = F.col("actual_starts_at").isNotNull() & (F.col("is_cancelled") == 0)
    return rows.groupBy("shift_group_id").agg(
        F.count_distinct("shift_id").alias("requested_pros"),
        F.count_distinct(F.when(started, F.col("worker_id"))).alias("fill_0d"),
        F.sum("is_cancelled").cast("bigint").alias("bus_cancel"),
        F.max("starts_at").alias("starts_at"), F.max("ends_at").alias("ends_at"),
        F.max("created_at").alias("created_at"),
        F.max("booking_applicant_rate_usd").alias("rate"),
        F.max("has_enabled_position_rate").alias("__fixed"),
        F.max("business_type_reference").alias("__type"), *(extra or []))


def _group_labels(cfg: FeatureConfig) -> list:
    length = elapsed("hour", "starts_at", "ends_at")
    dow = day_of_week("starts_at")
    return [
        (F.col("requested_pros") - F.col("bus_cancel")).alias("final_requested"),
        F.when(dow.isin(0, 6), 1).otherwise(0).cast("int").alias("weekend_gig"),
        F.when(F.hour("starts_at") > 18, 1).otherwise(0).cast("int").alias("night"),
        length.alias("shift_length"),
        (length * F.col("rate")).alias("total_shift_wages"),
        threshold_band(F.col("rate"), list(cfg.wage_band_edges), null_band=5).alias("wage_bucket_num"),
        elapsed("day", "created_at", "starts_at").alias("created_days_to_shift"),
        F.when(F.col("__fixed") == 1, F.lit("fixed")).otherwise(F.lit("flexible")).alias("pricing_type"),
        F.when(F.col("__type").isNotNull() & (F.col("__type") != cfg.industrial_business_type),
               F.lit("Hospitality")).otherwise(F.lit("Light Industrial")).alias("industry")]


def group_demand_counts(flat: DataFrame, companies: DataFrame,
                        cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per shift group: seats requested, filled and cancelled, calendar flags,
    length and wages, wage band, lead days, pricing type and sector."""
    agg = _group_measures(flat, companies)
    return agg.select("shift_group_id", "requested_pros", "fill_0d", "bus_cancel", *_group_labels(cfg))


def group_attributes(src: Sources) -> DataFrame:
    """Per shift group with at least one shift: region display name of the template's
    business, template position, Monday week of the start, seats, creation time and rate."""
    seats = src.shifts.groupBy("shift_group_id").agg(F.count(F.lit(1)).alias("requested"))
    groups = src.shift_groups.select(F.col("id").alias("shift_group_id"), "gig_id", "created_at",
                                     "starts_at", "booking_applicant_rate_usd")
    templates = src.gig_templates.select(F.col("id").alias("gig_id"), "business_id", "position_fk_id")
    businesses = src.businesses.select(F.col("id").alias("business_id"),
                                       F.col("regionmapping_id").alias("__region"))
    regions = src.regions.select(F.col("id").alias("__region"), F.col("displayname").alias("region"))
    out = (groups.join(seats, "shift_group_id")
           .join(templates, "gig_id", "left").join(businesses, "business_id", "left")
           .join(regions, "__region", "left"))
    return out.select("shift_group_id", "region", F.col("position_fk_id").alias("position"),
                      F.trunc(F.to_date("starts_at"), "week").alias("week"), "requested",
                      "created_at", "booking_applicant_rate_usd")


def competing_demand(src: Sources) -> DataFrame:
    """Per shift group: groups of the same region, position and week posted strictly
    earlier, their mean booking rate and their total seats.

    The self-join on ``created_at <`` is a running aggregate per (region,
    position, week) split by creation day, so a busy region and position is
    never paired group by group.
    """
    attrs = group_attributes(src)
    measures = [Measure("mp_shift_groups", "count", F.lit(1)),
                Measure("__rate_sum", "sum", F.col("booking_applicant_rate_usd")),
                Measure("__rate_n", "count", F.col("booking_applicant_rate_usd")),
                Measure("mp_total_requested", "sum", F.col("requested"))]
    peers = earlier_peers(attrs, ["region", "position", "week"], "created_at", measures,
                          bucket=F.to_date(F.col("created_at")))
    return peers.select(
        "shift_group_id", "mp_shift_groups",
        F.when(F.col("__rate_n") > 0, F.col("__rate_sum") / F.col("__rate_n")).alias("mp_avg_wage"),
        F.col("mp_total_requested").cast("bigint").alias("mp_total_requested"))


def shift_group_demand(src: Sources, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The fill-rate training row per shift group: who posted it, when, for how
    long and at what rate; seats requested, filled and cancelled; and competing
    demand posted earlier for the same region, position and week. The flat shift
    rows are aggregated once for both the counts and the descriptive fields."""
    flat = shift_facts_flat(src)
    described = [F.max("business_id").alias("business_id"), F.max("business_name").alias("business_name"),
                 F.max("biz_region_name").alias("biz_region_name"), F.max("company_id").alias("company_id"),
                 F.max("company_name").alias("company_name"), F.max("business_type").alias("business_type"),
                 F.max("gig_position").alias("gig_position"),
                 F.avg("booking_applicant_rate_usd").alias("avg_wage")]
    agg = _group_measures(flat, src.companies, described)
    counts = agg.select("*", *_group_labels(cfg))
    out = counts.join(competing_demand(src), "shift_group_id", "left")
    return out.select(
        "shift_group_id", "business_id", "business_name", "biz_region_name", "company_id",
        "company_name", "weekend_gig", "night", "shift_length", "total_shift_wages", "starts_at",
        "ends_at", "created_at", F.col("rate").alias("booking_applicant_rate_usd"), "business_type", "industry",
        "pricing_type", "wage_bucket_num", "gig_position", "avg_wage", "created_days_to_shift",
        "requested_pros", "fill_0d", "bus_cancel", "final_requested",
        F.coalesce(F.col("mp_shift_groups"), F.lit(0)).cast("bigint").alias("mp_shift_groups"),
        "mp_avg_wage", "mp_total_requested")


# --- bookings and cancellations ---------------------------------------------------------

def shift_starts(src: Sources) -> DataFrame:
    """Existing shifts that have an existing group, with the group's start and end."""
    groups = src.shift_groups.select(F.col("id").alias("shift_group_id"), "starts_at", "ends_at")
    return src.shifts.select(F.col("id").alias("shift_id"), "shift_group_id").join(groups, "shift_group_id")


def urgent(cancel_time: str, start: str) -> F.Column:
    """1 if fewer than 25 hour boundaries lie between the cancellation and the start
    (a cancellation after the start included), else 0 (also with no cancellation)."""
    return F.when(elapsed("hour", cancel_time, start) < URGENT_HOURS, 1).otherwise(0).cast("int")


def booking_log(worker_log: DataFrame) -> DataFrame:
    """The log rows the booking jobs read: bookings, cancellations and defect codes."""
    return worker_log.where(F.col("event").isin([9, 10] + DEFECT_CODES)).select(
        "worker_id", "shift_id", "event", "created_at")


def pairs_from(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Bookings paired with same-rank cancellations, from booking log rows and shift starts."""
    bookings = (log.where(F.col("event") == 9).select("worker_id", "shift_id", "created_at").distinct()
                .join(starts.select("shift_id", "starts_at"), "shift_id"))
    cancels = log.where(F.col("event") == 10).select("worker_id", "shift_id", "created_at")
    ranked_b = sequence_rank(bookings, ["worker_id", "shift_id"], "created_at", "booked_shift_n")
    ranked_c = sequence_rank(cancels, ["worker_id", "shift_id"], "created_at", "booked_shift_n")
    pairs = ranked_b.join(ranked_c.withColumnRenamed("created_at", "pro_cancel_time"),
                          ["worker_id", "shift_id", "booked_shift_n"], "left")
    return pairs.select("shift_id", "worker_id", F.col("created_at").alias("booked_time"),
                        F.col("booked_shift_n").cast("int"), "pro_cancel_time",
                        urgent("pro_cancel_time", "starts_at").alias("urgent_defect_shift"))


def booking_cancel_pairs(src: Sources) -> DataFrame:
    """Each booking (code 9, distinct on worker, shift and time) paired with the
    cancellation (code 10) of the same worker, shift and rank, plus the urgent label.
    Deleted log rows count; a (worker, shift) pair is small, so ranking it is cheap."""
    return pairs_from(booking_log(src.worker_log), shift_starts(src))


def completed_rows(src: Sources, clock: Clock) -> DataFrame:
    """Uncancelled shifts started before the clock, with hours (hour boundaries)."""
    kept = src.shifts.where((F.col("is_cancelled") == 0) & (F.col("actual_starts_at") < clock.as_of))
    return kept.select("worker_id", "actual_starts_at", "actual_ends_at",
                       elapsed("hour", "actual_starts_at", "actual_ends_at").alias("shift_length"),
                       F.col("id").alias("shift_id"))


def completed_shifts(src: Sources, clock: Clock) -> DataFrame:
    """Uncancelled shifts started before the clock, with hours (hour boundaries)
    and the worker's rank by start (ties share a rank). The rank is a running
    count split by start day, so one very busy worker spans many tasks."""
    ranked = sequence_rank(completed_rows(src, clock), ["worker_id"], "actual_starts_at", "completed_shift_n",
                           bucket=_day("actual_starts_at"))
    return ranked.select("worker_id", "actual_starts_at", "actual_ends_at", "shift_length", "shift_id",
                         "completed_shift_n")


def defects_from(log: DataFrame, starts: DataFrame) -> DataFrame:
    """No-shows, worker cancels and auto cancels logged under 25 hour boundaries
    before the start (distinct), ranked per worker by log time."""
    d = (log.where(F.col("event").isin(DEFECT_CODES))
         .join(starts.select("shift_id", "starts_at"), "shift_id")
         .where(elapsed("hour", "created_at", "starts_at") < URGENT_HOURS)
         .select("created_at", "shift_id", "worker_id", "starts_at").distinct())
    return sequence_rank(d, ["worker_id"], "created_at", "defect_n", bucket=_day("created_at"))


def defects(src: Sources) -> DataFrame:
    return defects_from(booking_log(src.worker_log), shift_starts(src))


def _no_staging(name: str, df: DataFrame) -> DataFrame:
    return df


def booking_history(src: Sources, clock: Clock, cfg: FeatureConfig = DEFAULT_CONFIG,
                    stage=_no_staging) -> DataFrame:
    """The late-cancel training table: every shift with each of its bookings, the
    paired cancellation and urgent label, and the booking worker's completed
    shifts and defects on other shifts strictly before the booking time.

    ``n_completed_shifts`` and ``n_defects`` are the largest ranks seen, not
    counts, so tied times count once. Unbooked shifts keep one row with a NULL
    worker.

    ``stage(name, frame)`` may store an intermediate result and return it read
    back (the booking log rows, shift starts and booking pairs are each read by
    several steps); by default nothing is stored.
    """
    log = stage("booking_log", booking_log(src.worker_log))
    starts = stage("shift_starts", shift_starts(src))
    pairs = stage("booking_pairs", pairs_from(log, starts))
    bookings = pairs.select("worker_id", "shift_id", "booked_time").distinct()
    record = _record_before(bookings, src, clock)
    defect_rows = defects_from(log, starts).select("worker_id", "shift_id", F.col("created_at").alias("booked_time"),
                                      F.col("defect_n"), F.col("created_at").alias("last_defect_time"))
    prior_defects = prior_excluding(bookings, defect_rows, ["worker_id"], "booked_time", "shift_id",
                                    ["defect_n", "last_defect_time"], bucket_of=F.to_date)
    enriched = (pairs.join(record, ["worker_id", "shift_id", "booked_time"], "left")
                .join(prior_defects, ["worker_id", "shift_id", "booked_time"], "left"))
    flat = shift_facts_flat(src).where(F.col("starts_at").isNotNull())
    out = flat.drop("worker_id").join(enriched, "shift_id", "left")
    return out.select(
        "shift_group_id", "shift_id", "business_id", "business_name", "gig_position", "biz_region_name",
        "worker_id", F.col("starts_at").alias("shift_starttime"), F.col("ends_at").alias("shift_enddate"),
        elapsed("hour", "starts_at", "ends_at").alias("shift_length"), "booked_time", "pro_cancel_time",
        F.coalesce(F.col("urgent_defect_shift"), F.lit(0)).cast("int").alias("urgent_defect_shift"),
        F.col("worker_booking_n").alias("booked_shift_n"),
        threshold_band(F.col("booking_applicant_rate_usd"), list(cfg.wage_band_edges), null_band=5)
        .alias("wage_bucket_num"),
        "booking_applicant_rate_usd", "last_completed_shift", "first_completed_shift",
        F.coalesce(F.col("n_completed_shifts"), F.lit(0)).cast("int").alias("n_completed_shifts"),
        F.coalesce(F.col("defect_n"), F.lit(0)).cast("int").alias("n_defects"), "last_defect_time")


def _record_before(bookings: DataFrame, src: Sources, clock: Clock) -> DataFrame:
    """For each booking, in one as-of pass over the worker's rows split by day:
    its rank among the worker's bookings (1 + bookings at earlier times), and the
    first and last start and the largest rank of the worker's completed shifts
    that started strictly before it. The largest rank is that of the latest
    earlier start: 1 + earlier completed shifts - shifts tied at that start."""
    completed = (src.shifts.where((F.col("is_cancelled") == 0) & (F.col("actual_starts_at") < clock.as_of) &
                                  F.col("worker_id").isNotNull())
                 .groupBy("worker_id", "actual_starts_at").agg(F.count(F.lit(1)).alias("__c")))
    completed_events = completed.select(
        "worker_id", F.col("actual_starts_at").alias("booked_time"),
        F.struct(F.col("actual_starts_at").alias("s"), F.col("__c").alias("c")).alias("__last"),
        F.col("actual_starts_at").alias("__first"), F.col("__c"), F.lit(None).cast("bigint").alias("__b"))
    booking_events = bookings.groupBy("worker_id", "booked_time").agg(F.count(F.lit(1)).alias("__b")).select(
        "worker_id", "booked_time", F.lit(None).cast(completed_events.schema["__last"].dataType).alias("__last"),
        F.lit(None).cast("timestamp_ntz").alias("__first"), F.lit(None).cast("bigint").alias("__c"), "__b")
    got = prior_aggregate(
        bookings, completed_events.unionByName(booking_events), ["worker_id"], "booked_time",
        [Measure("__last", "max", F.col("__last")), Measure("__first", "min", F.col("__first")),
         Measure("__c", "sum", F.col("__c")), Measure("__b", "sum", F.col("__b"))],
        bucket=_day("booked_time"))
    n_completed = F.when(F.col("__c") > 0, F.col("__c") - F.col("__last.c") + 1).otherwise(F.lit(0))
    return got.select("worker_id", "shift_id", "booked_time",
                      (F.coalesce(F.col("__b"), F.lit(0)) + 1).cast("int").alias("worker_booking_n"),
                      F.col("__last.s").alias("last_completed_shift"),
                      F.col("__first").alias("first_completed_shift"),
                      n_completed.cast("int").alias("n_completed_shifts"))


# --- booking cadence, commute, workload ------------------------------------------------

def booking_cadence(pairs: DataFrame) -> DataFrame:
    """Per booking: the worker's booking rows that day, and over the earlier days
    within 28 days of the booking time the number of active days and the mean
    rows per active day (0 when none). A booking not at midnight reaches back 27
    whole days, one at midnight 28."""
    daily = pairs.groupBy("worker_id", _day("booked_time").alias("day")).agg(
        F.count(F.lit(1)).alias("total"))
    spans = trailing_day_totals(daily, ["worker_id"], "day", "total", [27, 28])
    bookings = pairs.select("worker_id", "shift_id", "booked_time").distinct().withColumn(
        "day", _day("booked_time"))
    joined = bookings.join(spans, ["worker_id", "day"], "left")
    at_midnight = F.col("booked_time") == F.col("day").cast("timestamp_ntz")
    n_days = F.when(at_midnight, F.col("n_days_28")).otherwise(F.col("n_days_27"))
    total = F.when(at_midnight, F.col("sum_28")).otherwise(F.col("sum_27"))
    return joined.select(
        "worker_id", "shift_id", "booked_time", F.col("total").cast("bigint").alias("same_day_booked_shifts"),
        F.coalesce(n_days, F.lit(0)).cast("bigint").alias("n_days_shift_book"),
        F.when(n_days > 0, total / n_days).otherwise(F.lit(0.0)).cast("double").alias("avg_shift_booked"))


def commute_distance(pairs: DataFrame, src: Sources, axis_order: str = "geographic") -> DataFrame:
    """Per shift and booking worker, the smallest great-circle miles from the
    worker's home to the business place over the pair's bookings. Only bookings
    made after the worker signed up, by workers with a home point and an inferred
    region, count."""
    templates = src.gig_templates.select(F.col("id").alias("gig_id"), "business_id")
    places = src.businesses.select(F.col("id").alias("business_id"),
                                   F.col("place_latitude").cast("float").alias("place_lat"),
                                   F.col("place_longitude").cast("float").alias("place_lon"))
    shift_place = (src.shifts.select(F.col("id").alias("shift_id"), "gig_id")
                   .join(templates, "gig_id", "left").join(places, "business_id", "left"))
    homes = src.workers.where(F.col("inferred_regionmapping_id").isNotNull()).select(
        F.col("id").alias("home_worker"), "date_created",
        geocode_part("geocode", 1).alias("home_lat"), geocode_part("geocode", 2).alias("home_lon")
    ).where(F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull())
    booked = pairs.select("shift_id", "worker_id", "booked_time").join(shift_place, "shift_id", "left")
    looked = valid_from_lookup(booked, homes, "worker_id", "home_worker", "booked_time", "date_created")
    dist = sphere_miles("home_lat", "home_lon", "place_lat", "place_lon", axis_order)
    return looked.groupBy("shift_id", "worker_id").agg(F.min(dist).alias("dist"))


def business_centre_distance(src: Sources, cfg: FeatureConfig = DEFAULT_CONFIG,
                             axis_order: str = "geographic") -> DataFrame:
    """Miles from each business place to its region's centre (the region's geocode,
    with one fixed longitude override); NULL without a region or a coordinate."""
    regions = src.regions.where(F.col("geocode").isNotNull()).select(
        F.col("id").alias("__rid"), "geocode", F.col("displayname").alias("bus_region_name"),
        geocode_part("geocode", 1).alias("__clat"),
        F.when(F.col("id") == cfg.centre_override_region, F.lit(cfg.centre_override_longitude))
        .otherwise(geocode_part("geocode", 2).cast("double")).alias("__clon"))
    b = src.businesses.select(F.col("id").alias("business_id"), "name",
                              F.col("place_latitude").alias("latitude"),
                              F.col("place_longitude").alias("longitude"),
                              F.col("place_regionmapping_id").alias("regionmapping_id"))
    joined = b.join(regions, b["regionmapping_id"] == regions["__rid"], "left")
    dist = sphere_miles("__clat", "__clon", "latitude", "longitude", axis_order)
    return joined.groupBy("business_id", "name", "latitude", "longitude", "regionmapping_id", "geocode",
                          "bus_region_name").agg(F.min(dist).alias("dist"))


def workload_style(pairs: DataFrame, completed: DataFrame, idle_as_zero: bool = False) -> DataFrame:
    """Label each booking (distinct worker, shift and time) by tenure and recent hours:
    F14 (no first shift or booked under 15 days after it), inertia (no hours in
    the previous week), overworked, fulltime, else multi_app. Hours come from
    completed shifts overlapping the last 168 and 48 hours before the booking;
    tied first shifts give one row each. A worker with no recent shift has NULL
    weekly hours and is multi_app unless ``idle_as_zero``."""
    bookings = pairs.select("worker_id", "shift_id", "booked_time").distinct()
    spans = completed.where(F.col("worker_id").isNotNull())
    hours = interval_overlap_sums(bookings, spans, ["worker_id"], "booked_time", "actual_starts_at",
                                  "actual_ends_at", "shift_length", [168, 48],
                                  bucket_of=lambda t: F.to_date(t))
    # The first completed shifts are those at the worker's earliest start (rank 1).
    earliest = spans.groupBy("worker_id").agg(F.min("actual_starts_at").alias("actual_starts_at"))
    first = spans.join(earliest, ["worker_id", "actual_starts_at"]).select(
        "worker_id", F.col("actual_ends_at").alias("first_shift_end"))
    rows = hours.join(first, "worker_id", "left")
    week = F.when(F.col("n_168") > 0, F.col("sum_168"))
    if idle_as_zero:
        week = F.coalesce(week, F.lit(0))
    h48 = F.col("sum_48")
    label = rule_labels([
        (F.col("first_shift_end").isNull() | (elapsed("day", "first_shift_end", "booked_time") < 15), "F14"),
        (week == 0, "inertia"),
        ((week > 50) | (h48 > 23), "overworked"),
        ((week > 36) | (h48 > 15), "fulltime"),
    ], "multi_app")
    return rows.select("worker_id", "shift_id", "booked_time", "first_shift_end", label.alias("shift_style"))


def booking_features(src: Sources, clock: Clock, stage=_no_staging) -> DataFrame:
    """The late-cancel model's input: every booking of :func:`booking_history` with
    its cadence, commute, workload style and the business's distance from its
    region's centre. A missing lookup gives NULL; a booking with several styles (tied
    first shifts) has one row for each."""
    stored = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        stored[name] = stage(name, df)
        return stored[name]

    history = booking_history(src, clock, stage=keep).where(F.col("worker_id").isNotNull())
    pairs = stored["booking_pairs"]
    booking = ["worker_id", "shift_id", "booked_time"]
    commute = commute_distance(pairs, src).withColumnRenamed("dist", "commute_dist")
    centre = business_centre_distance(src).select("business_id", F.col("dist").alias("centre_dist"))
    style = workload_style(pairs, completed_rows(src, clock)).select(*booking, "shift_style").distinct()
    out = (history.join(booking_cadence(pairs), booking, "left").join(commute, ["shift_id", "worker_id"], "left")
           .join(centre, "business_id", "left").join(style, booking, "left"))
    return out.select(*history.columns, "same_day_booked_shifts", "n_days_shift_book", "avg_shift_booked",
                      "commute_dist", "centre_dist", "shift_style")


# --- double bookings ------------------------------------------------------------------

def double_booked_shifts(shifts: DataFrame, shift_groups: DataFrame) -> DataFrame:
    """Pairs of uncancelled shifts that one worker holds at the same time, by the times of
    their groups, with the time that both claim."""
    times = shift_groups.select(F.col("id").alias("shift_group_id"), "starts_at", "ends_at")
    held = shifts.where(F.col("worker_id").isNotNull() & (F.col("is_cancelled") == 0)).select("id", "worker_id", "shift_group_id")
    return overlapping_pairs(held.join(times, "shift_group_id"), "worker_id", "id", "starts_at", "ends_at").select(
        "worker_id", F.col("first_key").alias("first_shift_id"), F.col("second_key").alias("second_shift_id"),
        F.col("overlap_start").alias("overlap_starts_at"), F.col("overlap_end").alias("overlap_ends_at"))


# --- nearby supply --------------------------------------------------------------------

def nearby_supply(groups: DataFrame, zip_edges: DataFrame, src: Sources) -> DataFrame:
    """Per (business, shift group, creation time): distinct workers (by account)
    living in a zip adjacent to the business's place zip who signed up strictly
    before the group was created; 0 without a business, zip or neighbour.

    Each worker counts once per place zip, at the first time it appears in any
    neighbouring zip, and a running count per zip answers every group, so the
    cost is linear in workers and groups rather than their product.
    """
    places = src.businesses.select(F.col("id").alias("business_id"), "place_zipcode")
    probes = groups.select("business_id", "shift_group_id", "created_at").join(places, "business_id", "left")
    counted = neighbour_count(probes, "place_zipcode", "created_at", zip_edges, "zipcode", "zipcode_5mi",
                              src.workers, "zipcode", "user_id", "date_created", "pro_5mi",
                              bucket=F.to_date(F.col("__t")))
    return counted.select("business_id", "shift_group_id", "created_at", "pro_5mi")
