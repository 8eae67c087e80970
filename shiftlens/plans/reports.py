"""Table-level helper jobs: histograms, percentiles, pivots, long form, keys,
points, calendars and number series over the marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.config import KNOWN_EVENT_CODES
from shiftlens.functions.dates import elapsed
from shiftlens.functions.geo import MILES_TO_KM, geocode_part, haversine_distance
from shiftlens.functions.keys import equal_width_bucket, surrogate_key
from shiftlens.operators.aggregate import pivot
from shiftlens.operators.shape import unpivot
from shiftlens.sources.tables import Sources


def pay_rate_buckets(shifts: DataFrame, lo: float = 10.0, hi: float = 50.0, n: int = 8) -> DataFrame:
    """Number of shifts per equal-width bucket of the applicant pay rate; 0 below
    the range, ``n + 1`` at or above it. Shifts without a rate are left out."""
    return (shifts.where(F.col("applicant_rate_usd").isNotNull())
            .groupBy(equal_width_bucket("applicant_rate_usd", lo, hi, n).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_shifts")))


def approx_rate_percentiles(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Per region of the shift's business: exact count and approximate median and
    90th percentile of the applicant rate. ``percentile_approx`` keeps a bounded
    quantile summary per region (rank error about 1 / ``accuracy``), so a large
    region never gathers its rates in one place."""
    templates = src.gig_templates.select(F.col("id").alias("gig_id"), "business_id")
    regions = src.businesses.select(F.col("id").alias("business_id"), F.col("regionmapping_id").alias("region_id"))
    rated = (src.shifts.where(F.col("applicant_rate_usd").isNotNull()).select("gig_id", "applicant_rate_usd")
             .join(templates, "gig_id", "left").join(regions, "business_id", "left"))
    q = F.percentile_approx("applicant_rate_usd", [0.5, 0.9], accuracy)
    return (rated.groupBy("region_id").agg(F.count(F.lit(1)).alias("n_shifts"), q.alias("__q"))
            .select("region_id", "n_shifts", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))


def event_code_pivot(worker_log: DataFrame, codes: list[int] | None = None) -> DataFrame:
    """Per worker with undeleted log rows: one column per known code with the number
    of rows carrying it (0 when none)."""
    codes = codes or KNOWN_EVENT_CODES
    kept = worker_log.where(F.col("is_deleted") == 0)
    wide = pivot(kept, ["worker_id"], "event", codes, agg="sum", prefix="event_")
    return wide.select("worker_id", *[F.col(f"event_{c}").cast("bigint").alias(f"event_{c}") for c in codes])


def features_long(features: DataFrame, keep: list[str]) -> DataFrame:
    """Wide feature rows to (kept columns, field_name, value as text); NULLs stay."""
    return unpivot(features, cast_to="string", exclude=keep)


def shift_event_keys(worker_log: DataFrame) -> DataFrame:
    """Every log row with an MD5 key of worker, shift, event and recorded time, so
    repeated deliveries share a key."""
    schema = worker_log.schema
    fields = [(F.col(c), schema[c].dataType) for c in ("worker_id", "shift_id", "event", "recorded_at")]
    return worker_log.select("id", surrogate_key(fields).alias("surrogate_key"))


def worker_geocode_points(workers: DataFrame) -> DataFrame:
    """Each worker's home geocode split into 32-bit float latitude and longitude."""
    return workers.select("id", geocode_part("geocode", 1).alias("lat"),
                          geocode_part("geocode", 2).alias("lon"))


def date_spine(bounds: DataFrame, start: str, end: str, name: str = "date_day") -> DataFrame:
    """Days from ``start`` up to but excluding ``end`` for each row of ``bounds``
    (one row in practice). The spine has one row per calendar day."""
    days = F.sequence(F.col(start), F.date_sub(F.col(end), 1))
    return bounds.where(F.col(end) > F.col(start)).select(F.explode(days).alias(name))


def period_spine(spark: SparkSession, part: str, start: str, end: str) -> DataFrame:
    """``date_<part>`` = start + i parts for i from 0 up to the boundaries crossed
    from start to end, end excluded. Rows come from ``spark.range`` (distributed)."""
    from shiftlens.clock import Clock
    from shiftlens.functions.dates import add_periods, elapsed

    def lit(value):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

    s, e = Clock.at(start).as_of_value, Clock.at(end).as_of_value
    n = spark.range(1).select(elapsed(part, lit(s), lit(e)).alias("n")).first()["n"]
    steps = spark.range(0, max(int(n), 0))
    value = add_periods(lit(s), part, F.col("id").cast("int"))
    if part.lower() in ("day", "week", "month", "quarter", "year"):
        value = F.to_date(value)
    return steps.select(value.alias(f"date_{part.lower()}"))


def log_date_spine(worker_log: DataFrame) -> DataFrame:
    """Every day from the first to the last log day with the rows created that day (0 if none)."""
    per_day = worker_log.groupBy(F.to_date("created_at").alias("date_day")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    bounds = per_day.agg(F.min("date_day").alias("start"),
                         F.date_add(F.max("date_day"), 1).alias("end"))
    spine = date_spine(bounds, "start", "end")
    return spine.join(per_day, "date_day", "left").select(
        "date_day", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def number_series(spark: SparkSession, n: int) -> DataFrame:
    """``generated_number`` from 1 to ``n``; ``n`` must be positive."""
    if n is None or int(n) < 1:
        raise ValueError(f"number_series needs a positive n, got {n!r}")
    return spark.range(1, int(n) + 1).select(F.col("id").alias("generated_number"))


def largest_group_size(shifts: DataFrame) -> int:
    """The largest number of shifts in one shift group (one scalar to the driver)."""
    row = shifts.groupBy("shift_group_id").count().agg(F.max("count")).first()
    return int(row[0] or 0)


def region_month_report(src: Sources) -> DataFrame:
    """Per region and month of the group's start: seats requested, cancelled and
    filled, their percentages, and the amount billed for filled seats (paid hours
    at the business rate plus the booking fee). Shifts without a region form one
    NULL region; those without a group are left out."""
    groups = src.shift_groups.select(F.col("id").alias("shift_group_id"), "starts_at", "ends_at", "break_length")
    regions = (src.gig_templates.select(F.col("id").alias("gig_id"), "business_id")
               .join(src.businesses.select(F.col("id").alias("business_id"), F.col("regionmapping_id").alias("region_id")),
                     "business_id").select("gig_id", "region_id"))
    rows = (src.shifts.select("shift_group_id", "gig_id", "worker_id", "is_cancelled", "business_rate_usd", "booking_fee_usd")
            .join(groups, "shift_group_id").join(regions, "gig_id", "left"))
    cancelled = F.coalesce(F.col("is_cancelled") == 1, F.lit(False))
    filled = ~cancelled & F.col("worker_id").isNotNull()
    hours = (elapsed("minute", "starts_at", "ends_at") - F.coalesce("break_length", F.lit(0))) / 60
    billed = F.coalesce(hours * F.col("business_rate_usd"), F.lit(0.0)) + F.coalesce("booking_fee_usd", F.lit(0.0))
    sums = rows.groupBy("region_id", F.trunc(F.to_date("starts_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("requested"), F.count_if(cancelled).alias("cancelled"),
        F.count_if(filled).alias("filled"), F.sum(F.when(filled, billed).otherwise(0.0)).alias("billed_usd"))
    wanted = F.col("requested") - F.col("cancelled")
    return sums.select(
        "region_id", "month", "requested", "cancelled", "filled",
        F.when(wanted > 0, 100.0 * F.col("filled") / wanted).otherwise(0.0).alias("fill_pct"),
        (100.0 * F.col("cancelled") / F.col("requested")).alias("cancel_pct"), "billed_usd")


def worker_nearest_region(src: Sources) -> DataFrame:
    """Per worker, the region whose centre is nearest to the worker's home (the
    lowest id of equally near ones) and the distance in miles and kilometres;
    NULL without a home point.

    The centres are one short list, a row per region, that every task gets as a
    constant, so workers are neither joined nor shuffled."""
    lat, lon = geocode_part("geocode", 1), geocode_part("geocode", 2)
    centres = (src.regions.select("id", lat.alias("lat"), lon.alias("lon")).where("lat IS NOT NULL AND lon IS NOT NULL")
               .agg(F.collect_list(F.struct("id", "lat", "lon"))).scalar())
    homes = src.workers.select(F.col("id").alias("worker_id"), lat.alias("lat"), lon.alias("lon"),
                               centres.alias("centres"))
    near = F.array_min(F.transform("centres", lambda c: F.struct(
        haversine_distance(F.col("lat"), F.col("lon"), c["lat"], c["lon"]).alias("dist"), c["id"].alias("id"))))
    found = homes.select("worker_id", F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), near).alias("near"))
    return found.select("worker_id", F.col("near.id").alias("region_id"), F.col("near.dist").alias("dist_mi"),
                        (F.col("near.dist") * MILES_TO_KM).alias("dist_km"))


TOTALS = ("log_rows", "bookings", "quiz_attempts", "tier_changes")


def worker_totals(workers: DataFrame, tables: list[tuple[DataFrame, str]]) -> DataFrame:
    """Per worker, the number of distinct ids in each of the tables (frame, worker column), in
    the order of TOTALS; 0 where there are none."""
    out = workers.select(F.col("id").alias("worker_id"))
    for name, (table, key) in zip(TOTALS, tables):
        # Repeated deliveries of an id go first, so that only counts are left to add up.
        ids = table.groupBy(F.col(key).alias("worker_id"), "id").agg(F.lit(1).alias("one"))
        out = out.join(ids.groupBy("worker_id").agg(F.count("one").alias(name)), "worker_id", "left")
    return out.na.fill(0, list(TOTALS))
