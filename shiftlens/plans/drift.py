"""How far feature values moved between two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.shape import unpivot
from shiftlens.operators.windows import Measure, prefix_aggregate

KEYS = ["feature_set", "feature_name"]
SLICES = 16  # per doubling of a value, the parts into which its running counts are split


def feature_drift(sets: list[tuple[str, DataFrame, DataFrame]], stage=lambda name, df: df) -> DataFrame:
    """Per feature set and numeric feature (``rv_`` columns) of the runs a and b: the
    numbers of values, their means, and the largest difference between the shares of
    values up to any number (the two-sample Kolmogorov-Smirnov distance).

    ``sets`` holds (name, rows of a, rows of b). Values are counted first, rounded to
    six decimals, so the running counts see each different value once; ``stage`` may
    store those counts."""
    spark = sets[0][1].sparkSession
    names = [(name, c) for name, a, _ in sets for c in a.columns if c.startswith("rv_")]
    rows = spark.createDataFrame(names, "feature_set string, feature_name string").select(
        *KEYS, F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("side"))
    for name, a, b in sets:
        for side, df in (("a", a), ("b", b)):
            long = unpivot(df.select([c for c in df.columns if c.startswith("rv_")]), "double", field_name="feature_name")
            rows = rows.unionByName(long.select(F.lit(name).alias("feature_set"), "feature_name", "value", F.lit(side).alias("side")))
    of = lambda side: F.when(F.col("side") == side, F.col("value"))
    counts = stage("value_counts", rows.groupBy(*KEYS, F.round("value", 6).alias("value")).agg(
        F.count(of("a")).alias("a"), F.count(of("b")).alias("b"), F.sum(of("a")).alias("sum_a"), F.sum(of("b")).alias("sum_b")))
    totals = counts.groupBy(*KEYS).agg(*[F.sum(c).alias(f"all_{c}") for c in ("a", "b", "sum_a", "sum_b")])
    size = F.signum("value") * F.log2(F.abs("value") + 1)
    upto = prefix_aggregate(counts.where("value IS NOT NULL"), KEYS, ["value"],
                            [Measure("upto_a", "sum", F.col("a")), Measure("upto_b", "sum", F.col("b"))],
                            inclusive=True, bucket=F.floor(size * SLICES), nullable_keys=False)
    share = lambda side: F.when(F.col(f"all_{side}") > 0, F.col(f"upto_{side}") / F.col(f"all_{side}"))
    gaps = upto.join(totals, KEYS).groupBy(*KEYS).agg(F.max(F.abs(share("a") - share("b"))).alias("max_gap"))
    mean = lambda side: F.when(F.col(f"all_{side}") > 0, F.col(f"all_sum_{side}") / F.col(f"all_{side}"))
    return totals.join(gaps, KEYS, "left").select(
        *KEYS, F.col("all_a").alias("n_a"), F.col("all_b").alias("n_b"), mean("a").alias("mean_a"),
        mean("b").alias("mean_b"), "max_gap")
