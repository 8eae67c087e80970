"""Worker profile, tier, quiz and self-reported experience features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.clock import Clock
from shiftlens.config import FLAGS_KEEPING_NULL, TIER_LEVELS, WORKER_FLAGS
from shiftlens.functions.dates import days_since, elapsed, month_start
from shiftlens.operators.aggregate import category_milestones
from shiftlens.sources.tables import Sources


def level_milestones(level_log: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Per worker and tier level (exact spelling): times reached, first and last time."""
    levels = levels or ["bronze", "silver", "gold", "platinum"]
    return (level_log.where(F.col("level").isin(levels))
            .groupBy("worker_id", "level")
            .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first_at"),
                 F.max("created_at").alias("last_at")))


def worker_profile(src: Sources, clock: Clock) -> DataFrame:
    """Per worker with a status: profile flags with defaults, days since activity,
    and per tier the number of tier changes and their latest and oldest times."""
    w = src.workers.where(F.col("worker_status").isNotNull())
    tiers = category_milestones(src.level_log, ["worker_id"], "level", TIER_LEVELS, "created_at",
                                count_name="count_{v}", latest_name="latest_{v}",
                                oldest_name="oldest_{v}").withColumnRenamed("worker_id", "id")
    joined = w.join(tiers, "id", "left")
    flag_cols = []
    for flag in WORKER_FLAGS:
        value = F.col(flag) if flag in FLAGS_KEEPING_NULL else F.coalesce(F.col(flag), F.lit(0))
        flag_cols.append(value.cast("int").alias(f"b_{flag}"))
    today = clock.today
    tier_counts = [F.coalesce(F.col(f"count_{v}"), F.lit(0)).cast("bigint")
                   .alias(f"rv_int_count_{v}_level") for v in TIER_LEVELS]
    tier_times = []
    for v in TIER_LEVELS:
        tier_times += [F.col(f"latest_{v}").alias(f"ts_latest_date_{v}_achieved"),
                       F.col(f"oldest_{v}").alias(f"ts_oldest_date_{v}_achieved")]
    return joined.select(
        clock.ds.alias("ds"), F.col("id").alias("id_worker_id"),
        F.col("worker_status").alias("mc_worker_status"), *flag_cols,
        F.coalesce(F.col("background_check_status"), F.lit(0)).cast("int").alias("mc_background_check_status"),
        F.coalesce(F.col("w2_status"), F.lit(0)).cast("int").alias("mc_w2_status"),
        F.coalesce(F.col("applicant_app_os"), F.lit("UNKNOWN")).alias("mc_applicant_app_os"),
        days_since(today, "last_active", "last_login", "date_created").alias("rv_int_days_from_last_active"),
        days_since(today, "last_login", "date_created").alias("rv_int_days_from_last_login"),
        days_since(today, "date_modified", "date_created").alias("rv_int_days_from_last_modified"),
        F.col("like_count").alias("rv_int_like_count"),
        F.col("noshow_count").alias("rv_int_noshow_count"),
        F.col("unlike_count").alias("rv_int_unlike_count"),
        *tier_counts,
        F.col("last_active").alias("ts_last_active"), F.col("last_login").alias("ts_last_login"),
        *tier_times)


def quiz_features(src: Sources, clock: Clock) -> DataFrame:
    """Per worker: quiz attempts made before today with a quiz id; repeated rows
    count each time."""
    q = src.quiz_scores.where(F.col("quiz_config_id").isNotNull() & (F.col("created_at") < clock.midnight))
    agg = q.groupBy("user_id").agg(
        F.avg(F.when(F.col("has_passed") == 1, F.col("score"))).alias("rv_float_avg_pass_quiz_score"),
        F.count_distinct("quiz_config_id").alias("rv_int_num_unique_quizes"),
        F.count("has_passed").alias("rv_int_total_quiz_attempts"),
        F.sum("has_passed").cast("bigint").alias("rv_int_total_quizes_passed"),
        F.min("created_at").alias("ts_earliest_quiz_attempt"),
        F.max("created_at").alias("ts_latest_quiz_attempt"))
    return agg.select(
        clock.ds.alias("ds"), F.col("user_id").alias("id_worker_id"),
        "rv_float_avg_pass_quiz_score", "rv_int_num_unique_quizes", "rv_int_total_quiz_attempts",
        "rv_int_total_quizes_passed",
        F.datediff(clock.today, F.to_date("ts_earliest_quiz_attempt")).cast("int")
        .alias("rv_int_num_days_from_earliest_attempt"),
        F.datediff(clock.today, F.to_date("ts_latest_quiz_attempt")).cast("int")
        .alias("rv_int_num_days_from_latest_attempt"),
        "ts_earliest_quiz_attempt", "ts_latest_quiz_attempt")


def experience_spans(work_experience: DataFrame, clock: Clock, keep_open_ended: bool = False) -> DataFrame:
    """Valid, undeleted jobs with their length in months.

    A past job runs from its start month to its end month; a current one to
    its last modification. Current jobs without an end year are dropped unless
    ``keep_open_ended``. Rows equal on the worker, flags, business, the four
    date texts, months and both audit times count once.
    """
    we = work_experience.withColumn("start", month_start("startmonth", "startyear")).withColumn(
        "end", month_start("endmonth", "endyear"))
    present = F.col("is_present") == 1
    end_ok = F.col("end").isNotNull() & (F.col("end") < clock.today)
    if keep_open_ended:
        end_ok = end_ok | (present & F.col("endyear").isNull())
    kept = we.where((F.col("is_deleted") == 0) & F.col("start").isNotNull() &
                    (F.col("date_modified") < clock.midnight) & end_ok)
    months = F.when(present, elapsed("month", "start", "date_modified")).when(
        F.col("is_present") == 0, elapsed("month", "start", "end"))
    kept = kept.withColumn("months", months).where(F.col("months") > 0)
    return kept.select("user_id", "is_present", "business_id", "is_staffing_agency", "startmonth",
                       "startyear", "endmonth", "endyear", "months", "date_created",
                       "date_modified").distinct()


def experience_features(src: Sources, clock: Clock, keep_open_ended: bool = False) -> DataFrame:
    """Per worker: number and months of current, past, staffing-agency and other jobs."""
    spans = experience_spans(src.work_experience, clock, keep_open_ended)

    def n(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    def months(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("months")).otherwise(0)), F.lit(0)).cast("bigint")

    cur, past = F.col("is_present") == 1, F.col("is_present") == 0
    agency, other = F.col("is_staffing_agency") == 1, F.col("is_staffing_agency") == 0
    agg = spans.groupBy("user_id").agg(
        n(cur).alias("rv_int_num_unique_current_exps"), n(past).alias("rv_int_num_unique_past_exps"),
        n(agency).alias("rv_int_num_unique_staffing_agency_exps"),
        n(other).alias("rv_int_num_unique_non_staffing_agency_exps"),
        months(cur).alias("rv_int_current_exp_months"), months(past).alias("rv_int_past_exp_months"),
        months(agency).alias("rv_int_staffing_agency_exp"),
        months(other).alias("rv_int_non_staffing_agency_exp"))
    return agg.select(clock.ds.alias("ds"), F.col("user_id").alias("id_worker_id"),
                      *[c for c in agg.columns if c != "user_id"])
