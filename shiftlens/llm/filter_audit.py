"""What each of several filters removes, in every order in which they can be applied.

All orders pass through the same few states: which filters were applied so far.
So the documents are counted once by the set of filters that they fail, and a walk
over all sets of filters, which switches one filter on or off at a time, finds what
survives in each state. The steps of every order are differences of two states.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = "[#$%&*|]"
WORD_GAPS = "[\\x20\\x09-\\x0D]+"
MEASURES = ("documents", "good", "toxic")
MOST_FILTERS = 7  # 5,040 orders


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left in every state. ``cells[m]`` counts the documents that fail exactly the
    filters in the bits of ``m``; ``result[s]`` counts those left once the filters in ``s`` ran.

    The walk follows a Gray code. Each cell keeps the number of running filters that
    it fails, and leaves or joins the survivors when that number leaves or reaches zero."""
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), dtype=np.int64)
    left, state = cells.sum(axis=0), 0
    states = np.zeros_like(cells)
    states[0] = left
    for step in range(1, len(cells)):
        switched = step & -step
        state ^= switched
        hit = (masks & switched) > 0
        if state & switched:
            left = left - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            left = left + cells[hit & (failing == 0)].sum(axis=0)
        states[state] = left
    return states


def steps(cells: np.ndarray, names: str) -> dict[str, list]:
    """One entry per order of the filters and step in it; ``cells`` as for :func:`survivors`, with the columns of MEASURES."""
    n, states = len(names), survivors(cells)
    every = len(states) - 1
    gone = {(s, f): states[s] - states[s | 1 << f] for s in range(every + 1) for f in range(n) if not s >> f & 1}
    shapley = [sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * int(gone[s, f][0])
                   for s in range(every + 1) if not s >> f & 1) for f in range(n)]
    out: dict[str, list] = {c: [] for c in ("filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                                            "toxic_lost", "shapley")}
    for order in permutations(range(n)):
        state = 0
        for k, f in enumerate(order, 1):
            removed, good, toxic = gone[state, f].tolist()
            state |= 1 << f
            row = ("".join(names[i] for i in order), k, int(states[state][0]), removed, int(gone[0, f][0]) - removed,
                   int(gone[every ^ 1 << f, f][0]), good, toxic, shapley[f])
            for column, value in zip(out.values(), row):
                column.append(value)
    return out


def audit(counts: DataFrame, names: str) -> DataFrame:
    """The steps of all orders of the filters ``names`` (a letter each) for every ``part``.

    ``counts`` holds ``part``, ``failed`` (the k-th bit is set if the k-th filter is
    failed) and sums of ``documents``, ``good`` and ``toxic`` ones; several rows may
    share a part and ``failed``. Per part, order and step: ``kept`` after the step,
    ``removed`` in it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing only its filter), ``good_lost`` and ``toxic_lost`` among
    the removed, and ``shapley``, the sum of its filter's removed over all orders."""
    if len(names) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters, as every order of them is listed")
    cells = counts.groupBy("part", "failed").agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])

    def all_steps(table: pa.Table) -> pa.Table:
        found = np.zeros((2 ** len(names), len(MEASURES)), dtype=np.int64)
        found[table.column("failed").to_numpy()] = np.column_stack([table.column(m).to_numpy() for m in MEASURES])
        columns = steps(found, names)
        part = pa.array([table.column("part")[0].as_py()] * len(columns["step"]), pa.string())
        return pa.table([part, *map(pa.array, columns.values())], names=["part", *columns]).cast(schema)

    longs = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *[(c, pa.int64()) for c in longs]])
    return cells.groupBy("part").applyInArrow(all_steps, "part string, filter_order string, step int, " + ", ".join(
        f"{c} long" for c in longs))


def text_failures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``failed``, the bits of the filters that each ``text`` fails by itself:
    few words (1), few distinct words (2), many capitals (4), symbols (8)."""
    words = F.array_remove(F.split("text", WORD_GAPS), "")
    counted = docs.withColumn("words", words).withColumn("n", F.size("words")).withColumn("distinct", F.size(F.array_distinct("words")))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    rules = [F.col("n") < MIN_WORDS, 100 * F.col("distinct") < MIN_DISTINCT_PERCENT * F.col("n"),
             100 * capitals > MAX_CAPITAL_PERCENT * F.length("text"), F.col("text").rlike(SYMBOLS)]
    bits = sum((rule.cast("int") * 2**k for k, rule in enumerate(rules)), F.lit(0))
    return counted.withColumn("failed", bits).drop("words", "n", "distinct")


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their language) and the filters that they fail: those
    of :func:`text_failures`, and being a copy of a document with a smaller id (16).

    Null texts count as empty and null languages as ''. A document without an id is no
    copy and has none. Where an id has several labels, any that says good or toxic counts."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = text_failures(texts).select("doc_id", "part", F.sha2("text", 256).alias("text_key"), "failed")
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"),
                                         F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    # A text may have very many copies. They are counted in two steps, by id and then by
    # text, so each task sends on one row for all its copies.
    kinds = ["text_key", "part", "failed", "good", "toxic"]
    by_id = rows.groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    groups = by_id.groupBy(*kinds).agg(F.sum("n").alias("n"), first.alias("first"),
                                       F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("without_id"))
    groups = groups.withColumn("smallest", F.min("first.doc_id").over(Window.partitionBy("text_key")))
    originals = F.col("without_id") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    counted = F.array(F.struct(F.col("failed"), originals.alias("n")),
                      F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - originals).alias("n")))
    cells = groups.select("part", "good", "toxic", F.explode(counted).alias("cell"))
    n = F.col("cell.n")
    return cells.groupBy("part", F.col("cell.failed").alias("failed")).agg(
        F.sum(n).alias("documents"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def filter_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit` of the five document filters, named A to E in the order of their bits."""
    return audit(document_failures(docs, labels), "ABCDE")
