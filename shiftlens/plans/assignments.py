"""Assignment-level features and shift calendars.

Everything here is a chain of left lookups from the log or the shift groups to
their dimensions (templates, businesses, places), plus column arithmetic; the
small dimensions are broadcast by Spark when its size estimate allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.clock import Clock
from shiftlens.functions.dates import day_of_week, elapsed, local_time_in_column, period_last_day, period_start
from shiftlens.operators.shape import select_except
from shiftlens.plans.events import HISTORY_COUNTERS, PAIR_COUNTERS, history_on_mornings
from shiftlens.sources.tables import Sources

URGENT_EVENTS = (15, 26, 43)
URGENT_HOURS = 25


def paid_hours(start: str, end: str, break_minutes: str) -> F.Column:
    """(minute boundaries from start to end, minus the break) / 60, as a double.
    The break is subtracted whether or not it is paid."""
    minutes = elapsed("minute", start, end) - F.coalesce(F.col(break_minutes), F.lit(0))
    return minutes.cast("double") / F.lit(60.0)


def assignment_features(src: Sources, clock: Clock) -> DataFrame:
    """One row per assignment (code 9) logged yesterday on an uncancelled shift,
    repeats and deleted rows included: pay, paid hours, lead days, perks and the
    start in the business's local zone."""
    log = src.worker_log.where((F.col("event") == 9) &
                               (F.col("created_at") >= clock.days_before_midnight(1)) &
                               (F.col("created_at") < clock.midnight))
    return _on_uncancelled_shifts(log, src).select(clock.ds.alias("ds"), "*").drop("log_id")


def _on_uncancelled_shifts(log: DataFrame, src: Sources) -> DataFrame:
    """The log rows on uncancelled shifts, with the features of their shift."""
    shifts = src.shifts.where(F.col("is_cancelled") == 0).select(
        F.col("id").alias("shift_id"), "shift_group_id", "gig_id", "is_shift_lead", "business_rate_usd",
        "booking_fee_usd")
    groups = src.shift_groups.select(
        F.col("id").alias("shift_group_id"), "starts_at", "ends_at", "break_length", "is_break_paid",
        "booking_applicant_rate_usd", "current_applicant_rate_usd")
    templates = src.gig_templates.select(
        F.col("id").alias("gig_id"), "business_id", "background_check_required", "has_free_meals",
        "is_long_term_assignment", "w2_employees_only", "has_parking", "position_fk_id")
    places = src.businesses.select(F.col("id").alias("business_id"), "place_timezone")
    rows = (log.join(shifts, "shift_id").join(groups, "shift_group_id", "left")
            .join(templates, "gig_id", "left").join(places, "business_id", "left"))
    hours = paid_hours("starts_at", "ends_at", "break_length")
    local = local_time_in_column("starts_at", "place_timezone")
    return rows.select(
        F.col("id").alias("log_id"), F.col("business_id").alias("id_business_id"),
        F.col("worker_id").alias("id_worker_id"), F.col("shift_id").alias("id_shift_id"),
        F.col("created_at").alias("ts_event_created_at"), F.col("recorded_at").alias("ts_event_recorded_at"),
        F.col("event").cast("int").alias("mc_event"), F.col("is_shift_lead").alias("b_is_shift_lead"),
        F.col("booking_applicant_rate_usd").alias("rv_float_booking_applicant_rate_usd"),
        F.col("current_applicant_rate_usd").alias("rv_float_current_applicant_rate_usd"),
        (hours * F.col("booking_applicant_rate_usd")).alias("rv_float_pro_booking_rate_shift_earning"),
        (hours * F.col("current_applicant_rate_usd")).alias("rv_float_pro_current_rate_shift_earning"),
        elapsed("day", "recorded_at", "starts_at").cast("int").alias("rv_int_days_between_shift_and_worker_assigned"),
        F.col("background_check_required").alias("b_is_background_check_required"),
        F.col("is_break_paid").alias("b_is_break_paid"),
        F.col("has_free_meals").alias("b_is_free_food_provided"),
        F.col("is_long_term_assignment").alias("b_is_long_term_shift"),
        F.col("w2_employees_only").alias("b_is_w2_required"),
        F.col("has_parking").alias("mc_is_parking_available"),
        day_of_week(local).alias("mc_local_day_of_week"),
        F.hour(local).cast("int").alias("mc_local_start_hour"),
        F.col("position_fk_id").alias("mc_position_id"),
        hours.alias("rv_float_og_shift_duration_hours"),
        (hours * F.col("business_rate_usd")).alias("rv_float_og_total_shift_amount"),
        F.col("booking_fee_usd").alias("rv_float_shift_booking_fee"),
        F.col("business_rate_usd").alias("rv_float_shift_hourly_rate"),
        F.col("break_length").alias("rv_int_break_length"),
        local.alias("ts_local_starts_at"), F.col("starts_at").alias("ts_shift_group_starts_at"))


def assignment_training_set(src: Sources, clock: Clock) -> DataFrame:
    """One row per past assignment for models of late cancellations and no-shows.

    Besides the shift's features it has the worker's and the pair's history as known on the
    morning of the assignment, so that nothing written later leaks into it, and the outcome:
    whether the worker dropped out less than 25 hours before the start, or later."""
    log = src.worker_log
    past = (_on_uncancelled_shifts(log.where(F.col("event") == 9), src)
            .where(F.col("ts_shift_group_starts_at") < clock.as_of).dropDuplicates(["log_id"])
            .withColumn("day", F.to_date("ts_event_created_at")))
    asked = past.select(F.col("id_worker_id").alias("worker_id"), F.col("id_business_id").alias("business_id"), "day")
    for by, counters in ((["worker_id"], HISTORY_COUNTERS), (["worker_id", "business_id"], PAIR_COUNTERS)):
        history = history_on_mornings(src, asked.dropna(subset=by), by, counters)
        keys = {name: f"id_{name}" for name in by}
        past = past.join(history.withColumnsRenamed(keys), [*keys.values(), "day"], "left")
    starts = (src.shifts.select(F.col("id").alias("shift_id"), "shift_group_id")
              .join(src.shift_groups.select(F.col("id").alias("shift_group_id"), "starts_at"), "shift_group_id"))
    dropped = (log.where(F.col("event").isin(*URGENT_EVENTS)).join(starts, "shift_id")
               .where(elapsed("hour", "created_at", "starts_at") < URGENT_HOURS)
               .groupBy(F.col("worker_id").alias("id_worker_id"), F.col("shift_id").alias("id_shift_id"))
               .agg(F.max("created_at").alias("dropped_at")))
    late = F.coalesce(F.col("dropped_at") > F.col("ts_event_created_at"), F.lit(False)).cast("int")
    labelled = past.join(dropped, ["id_worker_id", "id_shift_id"], "left").withColumn("urgent_defect", late)
    front = ["log_id", "id_business_id", "id_worker_id", "id_shift_id"]
    return labelled.select(*front, *select_except(labelled, [*front, "day", "dropped_at", "mc_event"]).columns)


def assignment_lead_periods(src: Sources) -> DataFrame:
    """For every assignment event on an existing shift and group: calendar boundaries
    crossed from when it was recorded to the shift start, in five units."""
    starts = (src.shifts.select(F.col("id").alias("shift_id"), "shift_group_id")
              .join(src.shift_groups.select(F.col("id").alias("shift_group_id"), "starts_at"), "shift_group_id"))
    rows = src.worker_log.where(F.col("event") == 9).join(starts, "shift_id")
    return rows.select("id", "shift_id",
                       *[elapsed(unit, "recorded_at", "starts_at").alias(f"{unit}s")
                         for unit in ("minute", "hour", "day", "week", "month")])


def local_shift_calendar(src: Sources) -> DataFrame:
    """Per shift group: start in the business's zone, weekday (Sunday 0) and hour in
    UTC and locally, weekend and night flags, Monday week start and month end."""
    templates = src.gig_templates.select(F.col("id").alias("gig_id"), "business_id")
    places = src.businesses.select(F.col("id").alias("business_id"), "place_timezone")
    g = (src.shift_groups.select(F.col("id").alias("shift_group_id"), "gig_id", "starts_at")
         .join(templates, "gig_id", "left").join(places, "business_id", "left"))
    local = local_time_in_column("starts_at", "place_timezone")
    dow = day_of_week("starts_at")
    return g.select(
        "shift_group_id", local.alias("local_starts_at"), day_of_week(local).alias("local_day_of_week"),
        F.hour(local).cast("int").alias("local_hour"), dow.alias("day_of_week"),
        F.hour("starts_at").cast("int").alias("hour"),
        F.when(dow.isin(0, 6), 1).otherwise(0).cast("int").alias("weekend_gig"),
        F.when(F.hour("starts_at") > 18, 1).otherwise(0).cast("int").alias("night"),
        period_start("starts_at", "week").alias("week_start"),
        period_last_day("starts_at", "month").alias("month_last_day"))
