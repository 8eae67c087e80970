"""Urgent late-cancellation classifier trained on the booking history.

Every training row is one booking with its label (cancelled under 25 hour
boundaries before the start) and features known at booking time: the worker's
completed shifts and defects, booking cadence, the shift's length, rate band and
lead time, and the outcomes logged before the booking for the worker and for the
worker with this business. Rows are split by booking time: earlier bookings
train, later ones test, so the score is a held-out one.

Training runs on Spark ML (vector assembly, scaling and logistic regression
are distributed). Urgent cancellations are rare, so each counts for as many other
bookings as there are per cancellation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.clock import Clock
from shiftlens.functions.dates import elapsed
from shiftlens.operators.joins import prior_aggregate
from shiftlens.operators.windows import Measure
from shiftlens.plans import bookings
from shiftlens.sources.tables import Sources

BOOKING_FEATURES = ["n_completed_shifts", "n_defects", "booked_shift_n", "wage_bucket_num", "shift_length",
                    "lead_hours", "booking_applicant_rate_usd", "n_days_shift_book", "avg_shift_booked"]
# Outcomes counted before the booking, by event code: of the worker, and of the worker with the business.
WORKER_CODES = {1: "business_cancels", 9: "assigneds", 10: "unassigneds", 15: "no_shows", 26: "worker_cancels",
                43: "auto_cancels", 47: "minor_tardies", 48: "major_tardies", 56: "excuse_cancels"}
PAIR_CODES = {9: "assigneds_with_business", 10: "unassigneds_with_business"}


def _logged_before(bookings_made: DataFrame, log: DataFrame, by: list[str], codes: dict[int, str]) -> DataFrame:
    counts = [Measure(name, "sum", F.when(F.col("event") == code, 1).otherwise(0)) for code, name in codes.items()]
    return prior_aggregate(bookings_made, log, by, "booked_time", counts, bucket=F.to_date("booked_time"))


def training_rows(src: Sources, clock: Clock, stage=None) -> DataFrame:
    """One row per booking made before the clock, with label and features.
    ``stage`` is passed to :func:`shiftlens.plans.bookings.booking_history`."""
    history = bookings.booking_history(src, clock, **({"stage": stage} if stage else {})).where(
        F.col("worker_id").isNotNull() & (F.col("booked_time") < clock.as_of))
    cadence = bookings.booking_cadence(bookings.booking_cancel_pairs(src))
    rows = (history.join(cadence, ["worker_id", "shift_id", "booked_time"], "left")
            .withColumn("lead_hours", elapsed("hour", "booked_time", "shift_starttime")))
    business = (src.shifts.select(F.col("id").alias("shift_id"), "gig_id")
                .join(src.gig_templates.select(F.col("id").alias("gig_id"), "business_id"), "gig_id"))
    log = (src.worker_log.where((F.col("is_deleted") == 0) & F.col("event").isin(list(WORKER_CODES))).distinct()
           .select("worker_id", "shift_id", "event", F.col("created_at").alias("booked_time")))
    rows = _logged_before(rows, log, ["worker_id"], WORKER_CODES)
    rows = _logged_before(rows, log.where(F.col("event").isin(list(PAIR_CODES))).join(business, "shift_id"),
                          ["worker_id", "business_id"], PAIR_CODES)
    features = [*BOOKING_FEATURES, *WORKER_CODES.values(), *PAIR_CODES.values()]
    return rows.select("worker_id", "shift_id", "booked_time", F.col("urgent_defect_shift").cast("double").alias("label"),
                       *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])


def train_urgent_defect_model(src: Sources, clock: Clock, test_share: float = 0.2,
                              reg_param: float = 0.01, max_iter: int = 50, stage=None):
    """Fit the classifier on the bookings before the clock; see :func:`fit_and_score`."""
    from shiftlens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(src.spark)
    # The optimizer scans the training rows once per iteration: cut the lineage so
    # each pass reads the checkpointed rows instead of recomputing the joins.
    return fit_and_score(training_rows(src, clock, stage).checkpoint(), test_share, reg_param, max_iter)


def fit_and_score(rows: DataFrame, test_share: float = 0.2, reg_param: float = 0.01, max_iter: int = 50):
    """Fit on the earlier bookings and score the later ones.

    Returns the fitted pipeline, a one-row metrics table (rows and positives of both
    parts; area under ROC, accuracy, precision and recall on the held-out bookings)
    and the per-feature weights. The time cut is an approximate quantile of booking
    time, computed by Spark."""
    spark = rows.sparkSession
    features = [c for c in rows.columns if c not in ("worker_id", "shift_id", "booked_time", "label")]
    stamped = rows.withColumn("__t", F.unix_micros(F.col("booked_time").cast("timestamp")))
    quantiles = stamped.approxQuantile("__t", [1.0 - test_share], 0.001)
    if not quantiles:
        raise ValueError("no bookings before the clock to train on")
    train = stamped.where(F.col("__t") < F.lit(quantiles[0]))
    test = stamped.where(F.col("__t") >= F.lit(quantiles[0]))
    n_train, n_positive = train.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0)).cast("bigint")).first()
    weight = (n_train - n_positive) / n_positive if n_positive else 1.0
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg_param,
                           maxIter=max_iter),
    ])
    model = pipeline.fit(train.withColumn("weight", F.when(F.col("label") == 1, weight).otherwise(1.0)))
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    hit = (F.col("prediction") == 1) & (F.col("label") == 1)
    share = lambda part, of: F.try_divide(F.count_if(part), F.count_if(of))
    metrics = scored.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("label") == 1).alias("test_positives"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"),
        F.avg((F.col("label") == 0).cast("double")).alias("majority_accuracy"),
        share(hit, F.col("prediction") == 1).alias("test_precision"), share(hit, F.col("label") == 1).alias("test_recall"),
        F.lit(n_train).cast("bigint").alias("train_rows"), F.lit(n_positive).cast("bigint").alias("train_positives"),
        F.lit(float(auc)).alias("test_auc"))
    weights = model.stages[-1].coefficients.toArray().tolist()
    coef = spark.createDataFrame([(f, float(w)) for f, w in zip(features, weights)], "feature string, weight double")
    return model, metrics, coef
