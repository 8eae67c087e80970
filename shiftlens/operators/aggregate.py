"""Aggregation operators.

All of them are single ``groupBy().agg()`` passes, so Spark computes partial
aggregates before the shuffle and a hot key is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.config import EARLIEST_TIME_EVENTS, EVENT_CODES, LATEST_TIME_EVENTS
from shiftlens.functions.dates import elapsed


def group_summary(df: DataFrame, by: list[str], aggs: list[Column],
                  having: Column | None = None) -> DataFrame:
    """``GROUP BY`` with aggregates and an optional ``HAVING`` condition."""
    out = df.groupBy(*by).agg(*aggs)
    return out.where(having) if having is not None else out


def sum_where(cond: Column, value: Column | int = 1) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; 0 when none do (NULL only on empty input)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.sum(F.when(cond, v).otherwise(F.lit(0)))


def mean_where(cond: Column, value: Column) -> Column:
    """Mean of ``value`` over rows meeting ``cond``; NULL when none do."""
    return F.avg(F.when(cond, value))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def event_flags(log: DataFrame, by: list[str] | None = None, code_col: str = "event",
                time_col: str = "recorded_at") -> DataFrame:
    """One row per worker and shift: a 0/1 flag per known event code and the kept
    event times (latest for most codes, earliest for shift leads)."""
    by = by or ["worker_id", "shift_id"]
    code = F.col(code_col)
    aggs = [F.max(F.when(code == c, F.lit(1)).otherwise(F.lit(0))).cast("int").alias(f"b_is_{name}")
            for name, c in EVENT_CODES.items()]
    for name in LATEST_TIME_EVENTS:
        aggs.append(F.max(F.when(code == EVENT_CODES[name], F.col(time_col))).alias(f"ts_{name}_at"))
    for name in EARLIEST_TIME_EVENTS:
        aggs.append(F.min(F.when(code == EVENT_CODES[name], F.col(time_col))).alias(f"ts_{name}_at"))
    return log.groupBy(*by).agg(*aggs)


def category_milestones(df: DataFrame, by: list[str], category: str, values: list[str],
                        ts: str, count_name: str = "count_{v}", latest_name: str = "latest_{v}",
                        oldest_name: str = "oldest_{v}") -> DataFrame:
    """Count, latest and oldest time for each listed category value (exact match)."""
    cat = F.col(category)
    aggs = []
    for v in values:
        hit = cat == F.lit(v)
        aggs += [F.count(F.when(hit, F.lit(1))).alias(count_name.format(v=v)),
                 F.max(F.when(hit, F.col(ts))).alias(latest_name.format(v=v)),
                 F.min(F.when(hit, F.col(ts))).alias(oldest_name.format(v=v))]
    return df.where(cat.isin(values)).groupBy(*by).agg(*aggs)


def pivot(df: DataFrame, by: list[str], column: str, values: list, agg: str = "sum",
          cmp: str = "=", prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          distinct: bool = False) -> DataFrame:
    """Long to wide: one aggregate of ``case when column <cmp> value then a else b``
    per listed value. Values absent from a group give the else value (0), where
    Spark's native ``pivot().count()`` would give NULL."""
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
           ">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
           "<=": lambda a, b: a <= b}
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}[agg]
    aggs = []
    for v in values:
        expr = F.when(ops[cmp](F.col(column), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            expr = F.count_distinct(expr) if agg == "count" else fn(expr)
        else:
            expr = fn(expr)
        name = f"{prefix}{v}{suffix}"
        aggs.append(expr.alias(name))
    return df.groupBy(*by).agg(*aggs)


def session_rollup(events: DataFrame, user: str, session: str, ts: str,
                   event_type: str = "event_type", event_id: str = "event_id",
                   day_name: str = "event_day") -> DataFrame:
    """Per calendar day, user and session: first and last time, length in seconds
    (second boundaries), non-NULL event counts and distinct counts."""
    return (events.groupBy(F.to_date(F.col(ts)).alias(day_name), F.col(user), F.col(session))
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                 F.count(event_type).alias("num_event_types"),
                 F.count(event_id).alias("num_event_ids"),
                 # A set of the few types keeps one distinct count, so events are not expanded for two.
                 F.size(F.collect_set(event_type)).cast("long").alias("num_unique_event_types"),
                 F.count_distinct(F.col(event_id)).alias("num_unique_event_id"))
            .withColumn("session_length_seconds",
                        elapsed("second", "session_start", "session_end")))


def bucket_label(age: Column, edges: list[int], names: list[str]) -> Column:
    """Disjoint bucket of an age: the first edge it does not exceed, else the last name."""
    expr = None
    for edge, name in zip(edges, names):
        expr = (F.when(age <= edge, F.lit(name)) if expr is None
                else expr.when(age <= edge, F.lit(name)))
    return expr.otherwise(F.lit(names[len(edges)]))


def recency_buckets(df: DataFrame, by: list[str], bucket: Column, names: list[str],
                    measures: dict[str, Column], name_format: str = "{bucket}_{measure}") -> DataFrame:
    """Sum each measure into disjoint buckets; 0 where a bucket has no rows."""
    b = bucket.alias("__bucket")
    staged = df.select(*[F.col(c) for c in by], b, *[m.alias(k) for k, m in measures.items()])
    aggs = []
    for measure in measures:
        for name in names:
            aggs.append(F.sum(F.when(F.col("__bucket") == name, F.col(measure)).otherwise(F.lit(0)))
                        .cast("bigint").alias(name_format.format(bucket=name, measure=measure)))
    return staged.groupBy(*by).agg(*aggs)


def first_activity_cohort(df: DataFrame, by: list[str], ts: str, cond: Column | None = None,
                          name: str = "first_activity") -> DataFrame:
    """First time of activity (optionally restricted by ``cond``) per key."""
    value = F.col(ts) if cond is None else F.when(cond, F.col(ts))
    return df.groupBy(*by).agg(F.min(value).alias(name))


def distinct_counts(df: DataFrame, by: list[str], cols: dict[str, Column],
                    where: dict[str, Column] | None = None) -> DataFrame:
    """Exact distinct counts per group: ``cols`` maps output names to columns;
    ``where`` optionally restricts a count to rows meeting a condition."""
    where = where or {}
    aggs = [F.count_distinct(F.when(where[name], c) if name in where else c).alias(name)
            for name, c in cols.items()]
    return df.groupBy(*by).agg(*aggs)
