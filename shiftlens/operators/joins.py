"""Join operators, including the point-in-time joins the features need.

Spark has no as-of, range or interval join. Each one here is written so that
its cost stays linear in the input: the inequality is turned into an ordered
union of both sides and a running aggregate (see
:func:`shiftlens.operators.windows.prefix_aggregate`), never into a join that
emits every pair of rows sharing a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.operators.windows import Measure, prefix_aggregate

_SIDE = "__side"


def enrich(fact: DataFrame, dimensions: list[tuple[DataFrame, Column | list[str] | str]]) -> DataFrame:
    """Chain of left equi-joins from a fact table to its dimensions."""
    out = fact
    for dim, on in dimensions:
        out = out.join(dim, on, "left")
    return out


def require_match(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Inner equi-join."""
    return df.join(other, on, "inner")


def exclude_matches(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with no match in ``other`` (anti-join)."""
    return df.join(other, on, "left_anti")


def membership_flag(df: DataFrame, keys: DataFrame, left_on: str, right_on: str, name: str,
                    yes: str | int = 1, no: str | int = 0) -> DataFrame:
    """Label each row by whether its key occurs in ``keys`` (a semi-join as a column)."""
    distinct = keys.select(F.col(right_on).alias("__member")).where(
        F.col("__member").isNotNull()).distinct().withColumn("__hit", F.lit(True))
    joined = df.join(distinct, df[left_on] == distinct["__member"], "left")
    return joined.withColumn(name, F.when(F.col("__hit"), F.lit(yes)).otherwise(F.lit(no))).drop(
        "__member", "__hit")


def assemble_features(spine: DataFrame, parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """N-way left join on shared key columns; a missing part leaves NULLs."""
    out = spine
    for part in parts:
        out = out.join(part, keys, "left")
    return out


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row. The one-row side is broadcast (its
    size is bounded by construction) and joined without a key; no row pairs beyond
    one per input row are formed."""
    return df.crossJoin(F.broadcast(totals.limit(1)))


def side_by_side(counts: dict[str, DataFrame]) -> DataFrame:
    """Put several one-row, one-column aggregates next to each other in one row,
    without a join: the rows are unioned with a label and folded by one aggregate."""
    parts = [df.select(F.lit(name).alias("__name"), F.col(df.columns[0]).cast("double").alias("__v"))
             for name, df in counts.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(*[F.max(F.when(F.col("__name") == name, F.col("__v"))).alias(name) for name in counts])


def valid_from_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                      fact_ts: str, valid_from: str) -> DataFrame:
    """Left lookup that matches only dimension rows that already existed at ``fact_ts``."""
    cond = (fact[fact_key] == dim[dim_key]) & (fact[fact_ts] >= dim[valid_from])
    return fact.join(dim, cond, "left")


def prior_aggregate(probes: DataFrame, events: DataFrame, by: list[str], ts: str,
                    measures: list[Measure], bucket: Column | None = None,
                    inclusive_ties: bool = False) -> DataFrame:
    """As-of join: aggregates over each key's events strictly earlier than the probe.

    Probes and events are unioned and ordered by (ts, side) with probes first
    on equal times, so a probe sees only events with a smaller time (or equal
    ones too with ``inclusive_ties``). Measure expressions refer to event
    columns; they are NULL on probe rows and so contribute nothing.
    Events with a NULL key or time never match and are dropped first.
    """
    probe_side, event_side = (1, 0) if inclusive_ties else (0, 1)
    measure_cols = [m.name for m in measures]
    ev = events.where(F.col(ts).isNotNull())
    for k in by:
        ev = ev.where(F.col(k).isNotNull())
    ev = ev.select(*by, F.col(ts), *[m.expr.alias(m.name) for m in measures])
    ev = ev.withColumn(_SIDE, F.lit(event_side))
    pr_cols = [c for c in probes.columns]
    pr = probes.withColumn(_SIDE, F.lit(probe_side))
    for name in measure_cols:
        pr = pr.withColumn(name, F.lit(None).cast(ev.schema[name].dataType))
    ev_full = ev
    for c in pr_cols:
        if c not in ev_full.columns:
            ev_full = ev_full.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    unioned = pr.unionByName(ev_full.select(*pr.columns))
    running = [Measure(f"__run_{m.name}", m.kind, F.col(m.name)) for m in measures]
    result = prefix_aggregate(unioned, by, [F.col(ts), F.col(_SIDE)], running, inclusive=True,
                              bucket=bucket)
    result = result.where(F.col(_SIDE) == probe_side)
    return result.select(*pr_cols, *[F.col(f"__run_{m.name}").alias(m.name) for m in measures])


def prior_excluding(probes: DataFrame, events: DataFrame, by: list[str], ts: str,
                    differs_on: str, values: list[str], bucket_of=None) -> DataFrame:
    """As-of join that skips events on the probe's own ``differs_on`` value.

    Returns, for each probe, ``values`` of the latest strictly earlier event
    of the same key whose ``differs_on`` differs from the probe's. For values
    that never decrease with time (a rank by time, the time itself) that is
    also their maximum over those events.

    Events are ordered by (ts, differs_on); each carries itself and the event
    just before its current run of equal ``differs_on`` values. The last event
    before the probe answers unless it is on the probe's own value, in which
    case the event before its run does.

    With ``bucket_of`` (a function of the time column giving a value that never
    decreases with time, such as its day) that search runs inside each (key,
    bucket). A probe without an answer in its own bucket takes one from the
    earlier buckets: per bucket, the latest event (A) and the latest event on
    another value than A's (B) are kept, and from all earlier buckets' A and B
    the latest event (A*) and the latest one on another value than A*'s (B*)
    are found; the answer is A* unless it is on the probe's value, else B*.
    Every step is bounded by a bucket or by the number of buckets of a key.
    """
    if bucket_of is not None:
        return _prior_excluding_bucketed(probes, events, by, ts, differs_on, values, bucket_of)
    ev = events.where(F.col(ts).isNotNull() & F.col(differs_on).isNotNull())
    for k in by:
        ev = ev.where(F.col(k).isNotNull())
    spec = Window.partitionBy(*by).orderBy(F.col(ts), F.col(differs_on))
    me = F.struct(F.col(differs_on).alias("d"), *[F.col(v).alias(v) for v in values])
    ev = ev.select(*by, ts, differs_on, *values).withColumn("__me", me)
    ev = ev.withColumn("__prev", F.lag("__me").over(spec))
    ev = ev.withColumn("__run_start", F.col("__prev").isNull() |
                       (F.col("__prev.d") != F.col(differs_on)))
    carry = spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("__before_run", F.last(F.when(F.col("__run_start"), F.struct(
        F.col("__prev").alias("p"))), ignorenulls=True).over(carry).getField("p"))
    ev = ev.select(*by, F.col(ts), F.lit(1).alias(_SIDE), F.col(differs_on).alias("__d"),
                   "__me", "__before_run")

    pr_cols = probes.columns
    pr = probes.select(*[F.col(c) for c in pr_cols], F.lit(0).alias(_SIDE),
                       F.col(differs_on).alias("__d"),
                       F.lit(None).cast(ev.schema["__me"].dataType).alias("__me"),
                       F.lit(None).cast(ev.schema["__me"].dataType).alias("__before_run"))
    ev_full = ev
    for c in pr_cols:
        if c not in ev_full.columns:
            ev_full = ev_full.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    unioned = pr.unionByName(ev_full.select(*pr.columns))
    order = Window.partitionBy(*by).orderBy(F.col(ts), F.col(_SIDE), F.col("__d")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_last = unioned.withColumn("__last", F.last(F.when(F.col(_SIDE) == 1, F.struct(
        F.col("__me").alias("me"), F.col("__before_run").alias("br"))), ignorenulls=True).over(order))
    probes_out = with_last.where(F.col(_SIDE) == 0)
    pick = F.when(F.col("__last.me.d") != F.col(differs_on), F.col("__last.me")).otherwise(
        F.col("__last.br"))
    probes_out = probes_out.withColumn("__pick", pick)
    return probes_out.select(*pr_cols, *[F.col(f"__pick.{v}").alias(v) for v in values])


def _prior_excluding_bucketed(probes: DataFrame, events: DataFrame, by: list[str], ts: str,
                              differs_on: str, values: list[str], bucket_of) -> DataFrame:
    bkey = "__bucket"
    keys = by + [bkey]
    pr = probes.withColumn(bkey, bucket_of(F.col(ts)))
    ev = events.where(F.col(ts).isNotNull() & F.col(differs_on).isNotNull())
    for k in by:
        ev = ev.where(F.col(k).isNotNull())
    ev = ev.select(*by, ts, differs_on, *values).withColumn(bkey, bucket_of(F.col(ts)))
    within = prior_excluding(pr, ev.withColumn("__hit", F.lit(1)), keys, ts, differs_on, values + ["__hit"])

    # Per event bucket: the latest event (A) and the latest on another value (B).
    item = F.struct(F.col(ts).alias("t"), F.col(differs_on).alias("d"), *[F.col(v).alias(v) for v in values])
    tops = ev.groupBy(*keys).agg(F.max(item).alias("__a"))
    second = (ev.join(tops, keys).where(F.col(differs_on) != F.col("__a.d"))
              .groupBy(*keys).agg(F.max(item).alias("__a")))
    # These rows, at most two per bucket, in order of time: each takes along the latest
    # one before it on another value, the last before its run of equal values.
    order = Window.partitionBy(*by).orderBy(bkey, "__a")
    run_start = F.col("__prev").isNull() | (F.col("__prev.d") != F.col("__a.d"))
    before_run = F.last(F.when(run_start, F.struct(F.col("__prev").alias("p"))), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).getField("p")
    latest = (tops.unionByName(second).withColumn("__prev", F.lag("__a").over(order))
              .select(*keys, F.struct(F.col("__a").alias("a"), before_run.alias("b")).alias("__seen")))

    # Each probe bucket looks at the last of them in the buckets strictly before it: its
    # own row holds NULL and so comes first in its bucket.
    spine = latest.unionByName(pr.select(*keys).distinct().withColumn(
        "__seen", F.lit(None).cast(latest.schema["__seen"].dataType)))
    before = Window.partitionBy(*by).orderBy(bkey, "__seen").rowsBetween(Window.unboundedPreceding, -1)
    fallback = (spine.withColumn("__last", F.last("__seen", ignorenulls=True).over(before))
                .where(F.col("__seen").isNull())
                .select(*keys, F.col("__last.a").alias("__ta"), F.col("__last.b").alias("__tb")))

    joined = within.join(fallback, keys, "left")
    chosen = F.when(F.col("__ta.d") != F.col(differs_on), F.col("__ta")).otherwise(F.col("__tb"))
    hit = F.col("__hit").isNotNull()
    picked = [F.when(hit, F.col(v)).otherwise(chosen.getField(v)).alias(v) for v in values]
    return joined.select(*[c for c in probes.columns], *picked)


def earlier_peers(df: DataFrame, by: list[str], ts: str,
                  measures: list[Measure], bucket: Column | None = None) -> DataFrame:
    """Theta self-join written as a running aggregate: for each row, aggregates over
    rows of the same key with a strictly smaller ``ts``.

    Rows with a NULL key or time have no peers and are not peers of others:
    their measures come back NULL (counts 0). Rows sharing a time are combined
    first, so the running frame excludes every row at the current time.
    """
    valid = F.col(ts).isNotNull()
    for k in by:
        valid = valid & F.col(k).isNotNull()
    keyed = df.where(valid)
    per_time = keyed.groupBy(*by, ts).agg(*[
        {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[m.kind](m.expr).alias(m.name)
        for m in measures])
    rolled = [Measure(f"__peer_{m.name}", "sum" if m.kind == "count" else m.kind, F.col(m.name))
              for m in measures]
    running = prefix_aggregate(per_time, by, [F.col(ts)], rolled, inclusive=False,
                               bucket=bucket, nullable_keys=False)
    running = running.select(*by, ts, *[F.col(f"__peer_{m.name}").alias(m.name) for m in measures])
    out = df.join(running, on=by + [ts], how="left")
    for m in measures:
        if m.kind == "count":
            out = out.withColumn(m.name, F.coalesce(F.col(m.name), F.lit(0)).cast("bigint"))
    return out


def trailing_day_totals(daily: DataFrame, by: list[str], day: str, value: str,
                        spans: list[int]) -> DataFrame:
    """For each day row, count and sum of ``value`` over the key's earlier days
    within ``n`` days before it (days ``day - n`` to ``day - 1``), for each n.

    ``daily`` has one row per key and day, so the window holds at most one row
    per calendar day of a key.
    """
    out = daily.withColumn("__ud", F.unix_date(F.col(day)))
    for n in spans:
        spec = Window.partitionBy(*by).orderBy("__ud").rangeBetween(-n, -1)
        out = (out.withColumn(f"n_days_{n}", F.count(F.col(value)).over(spec))
                  .withColumn(f"sum_{n}", F.sum(F.col(value)).over(spec)))
    return out.drop("__ud")


def interval_overlap_sums(probes: DataFrame, spans: DataFrame, by: list[str], probe_ts: str,
                          start: str, end: str, length: str, lookback_hours: list[int],
                          bucket_of: callable | None = None) -> DataFrame:
    """For each probe time t, sum and count of ``length`` over the key's spans with
    ``end > t - h`` and ``start <= t``, for each look-back ``h`` in hours.

    A span contributes exactly while ``start <= t < end + h``. Each span becomes
    an opening event (``+length`` at ``start``) and, per look-back, a closing
    event (``-length`` at ``end + h``); one running sum over the key's events up
    to the probe answers every look-back at once. Events at a probe's own time
    are applied before it, matching ``<=`` on the start and ``>`` on the end.
    Spans whose interval is empty for a look-back (``end + h <= start``) emit
    nothing for it.
    """
    s = spans.where(F.col(start).isNotNull() & F.col(end).isNotNull() & F.col(length).isNotNull())
    for k in by:
        s = s.where(F.col(k).isNotNull())
    parts = []
    for h in lookback_hours:
        stop = F.timestamp_add("HOUR", F.lit(h), F.col(end))
        live = s.where(stop > F.col(start))
        cols = {}
        for other in lookback_hours:
            same = other == h
            cols[f"__v{other}"] = None if not same else F.col(length)
            cols[f"__n{other}"] = None if not same else F.lit(1)
        opened = live.select(*by, F.col(start).alias("__t"), *[
            (c if c is not None else F.lit(None)).cast("double" if n.startswith("__v") else "int").alias(n)
            for n, c in cols.items()])
        closed = live.select(*by, stop.alias("__t"), *[
            ((-c) if c is not None else F.lit(None)).cast("double" if n.startswith("__v") else "int").alias(n)
            for n, c in cols.items()])
        parts += [opened, closed]
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    events = events.withColumn(_SIDE, F.lit(0))
    pr = probes.select(*by, F.col(probe_ts).alias("__t")).distinct()
    for h in lookback_hours:
        pr = pr.withColumn(f"__v{h}", F.lit(None).cast("double")).withColumn(f"__n{h}", F.lit(None).cast("int"))
    pr = pr.withColumn(_SIDE, F.lit(1))
    unioned = events.unionByName(pr)
    bucket = bucket_of(F.col("__t")) if bucket_of else None
    measures = []
    for h in lookback_hours:
        measures += [Measure(f"sum_{h}", "sum", F.col(f"__v{h}")), Measure(f"n_{h}", "sum", F.col(f"__n{h}"))]
    run = prefix_aggregate(unioned, by, [F.col("__t"), F.col(_SIDE)], measures, inclusive=True, bucket=bucket)
    outs = []
    for h in lookback_hours:
        outs += [F.coalesce(F.col(f"sum_{h}"), F.lit(0.0)).alias(f"sum_{h}"),
                 F.coalesce(F.col(f"n_{h}"), F.lit(0)).cast("bigint").alias(f"n_{h}")]
    run = run.where(F.col(_SIDE) == 1).select(*by, F.col("__t").alias(probe_ts), *outs)
    return probes.join(run, on=by + [probe_ts], how="left")


def rank_pairs(opens: DataFrame, closes: DataFrame, by: list[str], ts: str,
               open_name: str, close_name: str, rank_name: str) -> DataFrame:
    """Pair the n-th open with the n-th close of the same key, by rank alone.

    Both sides are ranked by ``ts`` per key (SQL ``RANK``); each open gets the
    closes with equal key and rank, or one row with a NULL close time.
    """
    w = Window.partitionBy(*by).orderBy(F.col(ts))
    o = opens.withColumn(rank_name, F.rank().over(w)).withColumnRenamed(ts, open_name)
    c = closes.select(*by, F.col(ts).alias(close_name), F.rank().over(w).alias(rank_name))
    return o.join(c, on=by + [rank_name], how="left")


def neighbour_count(probes: DataFrame, probe_key: str, probe_ts: str, edges: DataFrame,
                    edge_from: str, edge_to: str, members: DataFrame, member_key: str,
                    member_id: str, member_ts: str, out: str,
                    bucket: Column | None = None) -> DataFrame:
    """Distinct members living one hop from the probe's key who joined strictly earlier.

    Each member counts once per probe key, at the earliest time it appears in
    any neighbouring key, so members listed under several neighbours are not
    counted twice. Probe keys with no edges, or NULL, count 0.
    """
    e = edges.select(F.col(edge_from).alias("__k"), F.col(edge_to).alias("__n")).where(
        F.col("__k").isNotNull() & F.col("__n").isNotNull()).distinct()
    wanted = probes.select(F.col(probe_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    e = e.join(wanted, "__k", "left_semi")
    m = members.select(F.col(member_key).alias("__n"), F.col(member_id).alias("__m"),
                       F.col(member_ts).alias("__t")).where(
        F.col("__m").isNotNull() & F.col("__t").isNotNull())
    first_seen = e.join(m, "__n").groupBy("__k", "__m").agg(F.min("__t").alias("__t"))
    ev = first_seen.select("__k", "__t", F.lit(1).alias("__one"), F.lit(1).alias(_SIDE))
    pr = probes.select(F.col(probe_key).alias("__k"), F.col(probe_ts).alias("__t")).where(
        F.col("__k").isNotNull() & F.col("__t").isNotNull()).distinct()
    pr = pr.select("__k", "__t", F.lit(None).cast("int").alias("__one"), F.lit(0).alias(_SIDE))
    run = prefix_aggregate(ev.unionByName(pr), ["__k"], [F.col("__t"), F.col(_SIDE)],
                           [Measure("__cnt", "count", F.col("__one"))], inclusive=True,
                           bucket=bucket, nullable_keys=False)
    run = run.where(F.col(_SIDE) == 0).select(F.col("__k").alias(probe_key),
                                              F.col("__t").alias(probe_ts), "__cnt")
    joined = probes.join(run, on=[probe_key, probe_ts], how="left")
    return joined.withColumn(out, F.coalesce(F.col("__cnt"), F.lit(0)).cast("bigint")).drop("__cnt")
