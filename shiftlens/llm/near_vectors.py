"""Near-duplicate vectors by random axes that close vectors share.

Equal vectors are merged first. A pass then draws random axes several times and
files each vector under the axis it lies closest to in every draw. Vectors filed
alike are all compared, so what else the table holds never comes between two of them.
How often two vectors share an axis depends on their cosine only. The number of
passes follows from it: a pair at the least cosine is missed about once in a
million, whatever the number of rows. More rows call for more draws a pass, which
keep the groups to compare small, and so for more passes.

The pairs that are close enough give the components. All links within a component
are then counted by comparing its vectors block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.components import components
from shiftlens.llm.staging import staged
from shiftlens.llm.vectors import matrix, usable

LEAST_COSINE = 0.95
MISSED = 1e-6
AXES = 64
MOST_DRAWS = 6
ROW_COST = 1000  # sending a vector to a group takes as long as so many comparisons
BLOCK_ROWS = 1024
SEED = 7


def _directions(vectors: pa.Array) -> np.ndarray:
    rows = matrix(vectors)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)  # no overflow in the squares
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _nearest_axes(shares: np.ndarray) -> np.ndarray:
    """The number of the axis, counted in both directions, that each row has the largest share along."""
    axis = np.abs(shares).argmax(axis=-1)
    return 2 * axis + (np.take_along_axis(shares, axis[..., None], axis=-1)[..., 0] < 0)


def _places(rows: np.ndarray, turn: int, draws: int) -> np.ndarray:
    """What each row is filed under in pass ``turn``: its nearest axes in ``draws`` draws, the first one leading."""
    place = np.full(len(rows), turn, dtype=np.int64)
    for k in range(draws):
        axes = np.random.default_rng((SEED, turn, k)).standard_normal((rows.shape[1], AXES))
        place = place * (2 * AXES) + _nearest_axes(rows @ axes)
    return place


def passes_needed(least: float, draws: int) -> int:
    """Passes after which a pair of cosine ``least`` has shared a place but for a chance of ``MISSED``."""
    one, other = np.random.default_rng(SEED).standard_normal((2, 20_000, AXES))
    other = least * one + math.sqrt(max(0.0, 1 - least * least)) * other
    shared = float((_nearest_axes(one) == _nearest_axes(other)).mean()) ** draws
    return 1 if shared == 1 else math.ceil(math.log(MISSED) / math.log1p(-max(shared, 1e-9)))


def _blocks(size: Column) -> Column:
    return F.ceil(size / BLOCK_ROWS).cast("int")


def _best_draws(vectors: DataFrame, least: float) -> int:
    """The number of draws a pass with the least work for these vectors, judged by the groups of one pass."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _directions(batch.column(0))
            for draws in range(1, MOST_DRAWS + 1 if len(rows) else 0):
                yield pa.record_batch([pa.array(np.full(len(rows), draws, np.int32)), pa.array(_places(rows, 0, draws))],
                                      names=["draws", "place"])

    size = F.col("size").cast("double")
    work = (vectors.select("vector").mapInArrow(places, "draws int, place long").groupBy("draws", "place")
            .agg(F.count(F.lit(1)).alias("size")).groupBy("draws")
            .agg(F.sum(size * (size + ROW_COST * _blocks(F.col("size")))).alias("work")).collect())
    return min(work, key=lambda r: (r["work"] * passes_needed(least, r["draws"]), r["draws"]))["draws"] if work else 1


def _connecting(near: np.ndarray) -> list[tuple[int, int]]:
    """Links of the symmetric table ``near`` that connect all that it connects."""
    links, free = [], near.sum(axis=1) > 1  # each row is near itself
    for start in np.flatnonzero(free).tolist():
        reached = [start] if free[start] else []
        free[start] = False
        while reached:
            k = reached.pop()
            more = np.flatnonzero(near[k] & free).tolist()
            free[more] = False
            links += [(k, other) for other in more]
            reached += more
    return links


def near_pairs(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Pairs ``(a, b)`` of ids with a cosine of at least ``least`` that connect all such pairs.

    ``vectors`` has (id, vector) and is read several times. A pair that others
    connect within a group is left out."""
    draws = _best_draws(vectors, least)
    passes = passes_needed(least, draws)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _directions(batch.column(1))
            for turn in range(passes if len(rows) else 0):
                yield pa.record_batch([pa.array(_places(rows, turn, draws)), *batch.columns], names=["place", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last group of a batch may go on in the next one
        for batch in batches:
            group, ids, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _directions(batch.column(2))
            if held:
                group, ids, rows = (np.concatenate(pair) for pair in zip(held, (group, ids, rows)))
            if not len(group):
                continue
            edges = np.append(0, np.flatnonzero(group[1:] != group[:-1]) + 1)
            yield linked(ids, rows, edges)
            held = group[edges[-1]:], ids[edges[-1]:], rows[edges[-1]:]
        if held:
            yield linked(*held[1:], np.array([0, len(held[0])]))

    def linked(ids: np.ndarray, rows: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        links = []
        for at, to in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if to - at > 1:
                near = rows[at:to] @ rows[at:to].T >= least
                np.fill_diagonal(near, True)
                links += [(at + a, at + b) for a, b in _connecting(near)]
        pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], names=["a", "b"])

    placed = vectors.select("id", "vector").mapInArrow(
        places, f"place long, id long, vector {vectors.schema['vector'].dataType.simpleString()}")
    large = staged(placed.groupBy("place").agg(_blocks(F.count(F.lit(1))).alias("blocks")).where("blocks > 1"))
    # A large group is cut into blocks, and every two blocks meet in a group of their own.
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    met = (placed.join(large, "place", "left").withColumn("own", F.coalesce(own, F.lit(0)))
           .withColumn("other", F.explode(F.expr("if(blocks is null, array(0), array_remove(sequence(0, blocks - 1), own))")))
           .select(F.xxhash64("place", F.least("own", other), F.greatest("own", other)).alias("met"), "id", "vector"))
    return met.repartition("met").sortWithinPartitions("met").mapInArrow(compare, "a long, b long").distinct()


def _link_counts(members: DataFrame, least: float) -> DataFrame:
    """``(id, n)``: partial counts of the rows that each vector is close to within its component,
    its own ones too, one row per block it meets. ``members`` has (component, id, vector, copies)."""
    # Written first, since a join with an aggregate at hand isn't split where a component is large.
    sizes = staged(members.groupBy("component").agg(_blocks(F.count(F.lit(1))).alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (members.join(sizes, "component").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      (F.col("own") > F.col("other")).alias("second"), "id", "vector", "copies"))

    def count(group: pa.Table) -> pa.Table:
        rows, second, copies = _directions(group.column("vector")), group.column("second").to_numpy(), group.column("copies").to_numpy()
        n = np.zeros(len(rows), dtype=np.int64)
        if group.column("low")[0] != group.column("high")[0]:
            near = rows[~second] @ rows[second].T >= least
            n[~second], n[second] = near @ copies[second], copies[~second] @ near
        else:
            near = rows @ rows.T >= least
            np.fill_diagonal(near, True)
            n += near @ copies
        return pa.table({"id": group.column("id"), "n": n})

    return placed.groupBy("component", "low", "high").applyInArrow(count, "id long, n long")


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Per vector: ``vec_id``, ``n_links`` (other vectors of its group with a cosine
    of at least ``least``), ``component_id`` (the smallest id that links reach) and
    ``kept`` (whether that is its own).

    A vector that is null, zero or holds null or non-finite components links with
    nothing. Vectors of different lengths aren't comparable and raise an error.
    Rows that repeat an id count as one vector with the smallest of its values."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    sound = staged(rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector")))
    merged = staged(sound.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    groups = staged(components(near_pairs(merged, least)).withColumnRenamed("node", "id"))
    counts = _link_counts(merged.join(groups, "id"), least).groupBy("id").agg(F.sum("n").alias("n"))
    judged = staged(merged.join(groups, "id", "left").join(counts, "id", "left").select(
        "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("n", "copies") - 1).alias("n_links")))
    found = rows.select("id").join(sound.join(judged, "vector").select("id", "component", "n_links"), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
