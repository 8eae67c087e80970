"""Data checks. Each returns a DataFrame of violations; zero rows passes.

The violations stay distributed; only the failure count (:func:`failures`)
reaches the driver. Every check takes an optional ``where`` condition applied
to its input first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.dates import add_periods, unit_index


def _where(df: DataFrame, where: Column | str | None) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def failures(violations: DataFrame, fail_calc: Column | None = None) -> int:
    """The failure count: the row count, or a custom aggregate over the violations."""
    if fail_calc is None:
        return violations.count()
    value = violations.agg(fail_calc.alias("f")).first()["f"]
    return int(value or 0)


def check_not_null(df: DataFrame, col: str, where=None) -> DataFrame:
    return _where(df, where).where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, where=None, count_name: str = "n_rows") -> DataFrame:
    """Non-NULL values found on more than one row, with their row count."""
    d = _where(df, where).where(F.col(col).isNotNull())
    return d.groupBy(col).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_unique_combination(df: DataFrame, cols: list[str], where=None,
                             count_name: str = "n_rows") -> DataFrame:
    """Key tuples on more than one row; NULLs group together."""
    d = _where(df, where)
    return d.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_accepted_values(df: DataFrame, col: str, values: list, where=None,
                          count_name: str = "n_rows") -> DataFrame:
    """Distinct non-NULL values outside the list, with their row count."""
    d = _where(df, where).where(F.col(col).isNotNull() & ~F.col(col).isin(values))
    return d.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def check_rejected_values(df: DataFrame, col: str, values: list, where=None) -> DataFrame:
    """Distinct values that are on the rejected list."""
    return _where(df, where).where(F.col(col).isin(values)).select(col).distinct()


def check_range(df: DataFrame, col: str, min_value=None, max_value=None, inclusive: bool = True,
                where=None) -> DataFrame:
    """Rows outside either optional bound; NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return _where(df, where).where(c.isNotNull() & bad)


def check_at_least_one(df: DataFrame, col: str, where=None) -> DataFrame:
    """One row if the column has no non-NULL value (an empty table fails too)."""
    agg = _where(df, where).agg(F.count(col).alias("non_null"))
    return agg.where(F.col("non_null") == 0)


def check_not_constant(df: DataFrame, col: str, where=None) -> DataFrame:
    """One row if the column has exactly one distinct non-NULL value."""
    agg = _where(df, where).agg(F.count_distinct(col).alias("distinct_values"))
    return agg.where(F.col("distinct_values") == 1)


def check_not_null_share(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                         where=None, name: str = "share") -> DataFrame:
    """The non-NULL share of a column, if it lies outside the bounds; an empty table passes."""
    agg = _where(df, where).agg(F.try_divide(F.count(col).cast("double"),
                                             F.count(F.lit(1)).cast("double")).alias(name))
    return agg.where(F.col(name).isNotNull() &
                     ((F.col(name) < F.lit(at_least)) | (F.col(name) > F.lit(at_most))))


def check_expression(df: DataFrame, expression: Column | str, condition: Column | str | None = None) -> DataFrame:
    """Rows meeting the condition for which the expression is false; NULL passes."""
    expr = F.expr(expression) if isinstance(expression, str) else expression
    d = _where(df, condition)
    return d.where(~expr)


def rule_report(tables: dict[str, DataFrame], rules: list[tuple[str, str, str]]) -> DataFrame:
    """How many rows break each rule ``(name, table, expression)``, and what share that is.

    A row breaks a rule if the expression is false; NULL passes. All rules of a table are
    counted in one pass over it. :func:`check_expression` gives the rows themselves."""
    reports = []
    for table in dict.fromkeys(name for _, name, _ in rules):
        own = [(name, expression) for name, of, expression in rules if of == table]
        counts = tables[table].agg(F.count(F.lit(1)).alias("n_rows"), F.array(*[
            F.struct(F.lit(name).alias("rule_name"), F.count(F.when(~F.expr(rule), 1)).alias("failures")) for name, rule in own]).alias("found"))
        reports.append(counts.select(F.lit(table).alias("table_name"), "n_rows", F.inline("found")))
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    share = F.when(F.col("n_rows") > 0, 100 * F.col("failures") / F.col("n_rows")).otherwise(0.0)
    return report.select("rule_name", "table_name", "n_rows", "failures", share.alias("failed_pct"), (F.col("failures") == 0).alias("passed"))


def check_recency(df: DataFrame, col: str, as_of: Column, part: str, interval: int,
                  where=None) -> DataFrame:
    """Newest value and threshold if the newest is older than the threshold."""
    agg = _where(df, where).agg(F.max(col).alias("newest"))
    agg = agg.withColumn("threshold", add_periods(as_of, part, -interval))
    return agg.where(F.col("newest").isNotNull() & (F.col("newest") < F.col("threshold")))


def check_relationship(df: DataFrame, col: str, to: DataFrame, field: str,
                       from_condition=None, to_condition=None) -> DataFrame:
    """Child rows whose non-NULL key has no parent."""
    child = _where(df, from_condition).where(F.col(col).isNotNull())
    parent = _where(to, to_condition).select(F.col(field).alias("__parent")).distinct()
    return child.join(parent, child[col] == parent["__parent"], "left_anti")


def check_row_counts(a: DataFrame, b: DataFrame, name: str, mode: str = "equal") -> DataFrame:
    """Both row counts and the failure count: |a - b| (``equal``), or a's excess,
    1 when equal, else 0 (``fewer``)."""
    from shiftlens.operators.joins import side_by_side
    both = side_by_side({"a_rows": a.agg(F.count(F.lit(1))), "b_rows": b.agg(F.count(F.lit(1)))})
    if mode == "equal":
        fail = F.abs(F.col("a_rows") - F.col("b_rows"))
    elif mode == "fewer":
        fail = F.when(F.col("a_rows") > F.col("b_rows"), F.col("a_rows") - F.col("b_rows")).when(
            F.col("a_rows") == F.col("b_rows"), F.lit(1)).otherwise(F.lit(0))
    else:
        raise ValueError("mode must be 'equal' or 'fewer'")
    return both.select(F.lit(name).alias("check_name"), F.col("a_rows").cast("bigint"),
                       F.col("b_rows").cast("bigint"), fail.cast("bigint").alias("failures"))


def check_equality(a: DataFrame, b: DataFrame, compare_columns: list[str] | None = None,
                   label_a: str = "a_minus_b", label_b: str = "b_minus_a") -> DataFrame:
    """Distinct rows on only one side, tagged ``which_diff``; duplicates are ignored
    and NULL matches NULL."""
    cols = compare_columns or a.columns
    sa, sb = a.select(*cols), b.select(*cols)
    left = sa.subtract(sb).withColumn("which_diff", F.lit(label_a))
    right = sb.subtract(sa).withColumn("which_diff", F.lit(label_b))
    return left.unionByName(right).select("which_diff", *cols)


def equality_failures(a: DataFrame, b: DataFrame, diff: DataFrame) -> int:
    """Rows of the difference plus the absolute imbalance of the two sides' row counts."""
    from shiftlens.operators.joins import side_by_side
    row = side_by_side({"n": a.agg(F.count(F.lit(1))), "m": b.agg(F.count(F.lit(1))),
                        "d": diff.agg(F.count(F.lit(1)))}).first()
    return int(row["d"] + abs(row["n"] - row["m"]))


def check_cardinality(a: DataFrame, col: str, b: DataFrame, field: str,
                      label_a: str = "a", label_b: str = "b", key_name: str = "value",
                      count_name: str = "n") -> DataFrame:
    """(value, count) pairs found on one side only, tagged ``which_side``."""
    ca = a.groupBy(F.col(col).alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))
    cb = b.groupBy(F.col(field).alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))
    left = ca.subtract(cb).withColumn("which_side", F.lit(label_a))
    right = cb.subtract(ca).withColumn("which_side", F.lit(label_b))
    return left.unionByName(right).select("which_side", key_name, count_name)


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: list[str],
                           gaps: str = "allowed", zero_length: bool = False,
                           order_extra: list[str] = (), bucket: Column | None = None) -> DataFrame:
    """Ranges that are open (NULL upper), inverted, empty or out of step with the
    next range of the same partition, with the first reason that applies.

    ``gaps``: ``allowed`` needs upper <= next lower, ``not_allowed`` upper =
    next lower, ``required`` upper < next lower. With ``bucket`` (never
    decreasing along ``lower``, such as its day) the next range is found per
    (partition, bucket) and carried across buckets, so a partition holding many
    ranges is not sorted in one task.
    """
    if bucket is not None:
        from shiftlens.operators.windows import next_in_order
        d = next_in_order(df, list(partition_by), [lower, *order_extra], lower, "__next_lower", bucket=bucket)
    else:
        spec = Window.partitionBy(*partition_by).orderBy(F.col(lower), *[F.col(c) for c in order_extra])
        d = df.withColumn("__next_lower", F.lead(lower).over(spec))
    lo, hi, nxt = F.col(lower), F.col(upper), F.col("__next_lower")
    step_ok = {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]
    reason = (F.when(hi.isNull() | lo.isNull(), F.lit("open"))
              .when(hi < lo, F.lit("inverted")))
    if not zero_length:
        reason = reason.when(hi == lo, F.lit("empty"))
    reason = reason.when(nxt.isNotNull() & ~step_ok, F.lit("overlap"))
    return d.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("__next_lower")


def check_sequential(df: DataFrame, col: str, interval: int = 1, part: str | None = None,
                     previous_name: str = "previous_value") -> DataFrame:
    """Distinct values that are not the previous distinct value plus the step.

    The values are split into ranges by a coarse key (the year of a date, or
    the value divided by 1024 for numbers); a window inside each range finds
    predecessors, and the first value of each range takes the last value of
    the range before it, so no single task sorts all values.
    """
    values = df.select(F.col(col).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    if part:
        coarse = F.year(F.col("__v"))
    else:
        coarse = F.floor(F.col("__v") / F.lit(1024))
    values = values.withColumn("__r", coarse)
    spec = Window.partitionBy("__r").orderBy("__v")
    values = values.withColumn("__prev", F.lag("__v").over(spec))
    last_per_range = values.groupBy("__r").agg(F.max("__v").alias("__last"))
    order = Window.orderBy("__r")
    carried = last_per_range.withColumn("__prev_range_last", F.lag("__last").over(order)).select(
        "__r", "__prev_range_last")
    values = values.join(carried, "__r", "left").withColumn(
        "__prev", F.coalesce(F.col("__prev"), F.col("__prev_range_last")))
    if part:
        expected = unit_index(F.col("__prev"), part) + F.lit(interval)
        ok = unit_index(F.col("__v"), part) == expected
    else:
        ok = F.col("__v") == F.col("__prev") + F.lit(interval)
    bad = values.where(F.col("__prev").isNotNull() & ~ok)
    return bad.select(F.col("__v").alias(col), F.col("__prev").alias(previous_name))
