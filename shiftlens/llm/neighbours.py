"""Approximate nearest neighbours by inner product, with a tree of k-means centres.

The tree is fitted to a bounded sample; every row is then filed under one of its
leaves. A query visits leaves best bin first: a priority queue holds the tree's
open branches by distance, and the closest is opened next. How many leaves a query
visits is calibrated on the sample, widening until the wanted recall is reached.

One more component turns the largest inner product into the smallest distance: it
lengthens all rows to the longest one's norm.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.llm.staging import staged
from shiftlens.llm.vectors import matrix, usable

SAMPLE_ROWS = 8192
BRANCHES = 8
LEAF_ROWS = 64
WANTED_RECALL = 0.97
TRIAL_QUERIES = 128
BLOCK_ROWS = 4096
SHELVES = 16
NEAREST = 20


def lengthened(rows: np.ndarray, norm: float) -> np.ndarray:
    """Rows with one more component that gives each the length ``norm``."""
    rest = np.maximum(0.0, norm**2 - (rows * rows).sum(axis=1))
    return np.column_stack([rows, np.sqrt(rest)])


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres * centres).sum(axis=1) - 2 * rows @ centres.T


@dataclass
class CentreTree:
    """Nodes in arrays: a centre each, the range of children, and a number for each leaf."""

    centres: np.ndarray
    children: np.ndarray
    leaf: np.ndarray
    leaves: int
    visits: int = 1

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: the closest child at every level."""
        node = np.zeros(len(rows), dtype=np.int64)
        while (inner := self.leaf[node] < 0).any():
            for parent in np.unique(node[inner]):
                own = np.flatnonzero(node == parent)
                first, end = self.children[parent]
                node[own] = first + _distances(rows[own], self.centres[first:end]).argmin(axis=1)
        return self.leaf[node]

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best bin first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(int(self.leaf[node]))
                continue
            first, end = self.children[node]
            for k, distance in enumerate(_distances(query[None], self.centres[first:end])[0].tolist(), first):
                heapq.heappush(queue, (distance, k))
        return found


def fit_tree(rows: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS, turns: int = 6, seed: int = 3) -> CentreTree:
    """Split the rows by k-means again and again until ``leaf_rows`` or fewer (or only equal ones) are together."""
    draw = np.random.default_rng(seed)
    centres, children, leaf, leaves = [rows.mean(axis=0)], [(0, 0)], [-1], 0
    todo = [(0, np.arange(len(rows)))]
    for node, own in todo:  # grows while it is read
        part = np.zeros(len(own), dtype=np.int64)
        if len(own) > leaf_rows:
            middle = rows[draw.choice(own, branches, replace=False)]
            for _ in range(turns):
                part = _distances(rows[own], middle).argmin(axis=1)
                middle = np.array([rows[own[part == k]].mean(axis=0) if (part == k).any() else middle[k] for k in range(branches)])
        used = np.unique(part)
        if len(used) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        children[node] = (len(centres), len(centres) + len(used))
        for k in used:
            todo.append((len(centres), own[part == k]))
            centres.append(middle[k])
            children.append((0, 0))
            leaf.append(-1)
    return CentreTree(np.array(centres), np.array(children), np.array(leaf), leaves)


def calibrate(tree: CentreTree, rows: np.ndarray, queries: np.ndarray, wanted: float, nearest: int = NEAREST) -> CentreTree:
    """Widen the visits until the queries find the share ``wanted`` of their nearest sample rows."""
    filed = tree.file(rows)
    last = []  # for each true neighbour, how many leaves must be visited to see it
    for query in queries:
        order = np.empty(tree.leaves, dtype=np.int64)
        order[tree.visit(query, tree.leaves)] = np.arange(1, tree.leaves + 1)
        last += order[filed[np.argsort(-(rows @ query), kind="stable")[:nearest]]].tolist()
    tree.visits = int(np.quantile(last, wanted, method="higher")) if last else tree.leaves
    return tree


def _best(scores: np.ndarray, ids: np.ndarray, query: np.ndarray, rows: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of the nearest rows; ``scores`` are -inf where the query doesn't look."""
    seen = np.flatnonzero(scores > -np.inf)
    if len(seen) > nearest:
        edge = np.partition(scores[seen], -nearest)[-nearest]
        # A matrix product may round equal rows differently, so rows just below the edge are scored again too.
        seen = seen[scores[seen] >= edge - 1e-9 * max(1.0, abs(edge))]
    exact = (rows[seen] * query).sum(axis=1)
    order = np.lexsort((ids[seen], -exact))[:nearest]
    return seen[order], exact[order]


def nearest_rows(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, wanted: float = WANTED_RECALL,
                 sample_rows: int = SAMPLE_ROWS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the rows of
    ``vectors`` with the largest inner product, ties by the smaller id, without the
    row of the query's own id.

    Null, zero and non-finite vectors and null ids take no part. The tree is fitted
    to the ``sample_rows`` rows with the smallest hash of their id; all rows are
    filed. A leaf's rows and the queries that visit it are compared in blocks of
    bounded size, so a vector that repeats very often is spread over many tasks."""
    sound = lambda df: df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows, asked = sound(vectors), sound(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    norm = rows.agg(F.max(length)).first()[0]
    result = "query_id long, vec_id long, score double"
    if norm is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow().column(0))
    longer = lengthened(sample, norm)
    trial = np.column_stack([sample, np.zeros(len(sample))])[:TRIAL_QUERIES]
    tree = calibrate(fit_tree(longer), longer, trial, wanted, nearest)
    shelf_of = np.arange(tree.leaves) * SHELVES // tree.leaves

    def file(batches):
        for batch in batches:
            leaf = tree.file(lengthened(matrix(batch.column(1)), norm)) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.record_batch([pa.array(leaf.astype(np.int32)), pa.array(shelf_of[leaf].astype(np.int32)), *batch.columns],
                                  names=["leaf", "shelf", "id", "vector"])

    def visit(batches):
        for batch in batches:
            found = [sorted(tree.visit(np.append(q, 0.0), tree.visits)) for q in matrix(batch.column(1))] if batch.num_rows else []
            yield pa.record_batch([pa.array(found, pa.list_(pa.int32())), *batch.columns], names=["leaves", "id", "vector"])

    kind = rows.schema["vector"].dataType.simpleString()
    filed = staged(rows.mapInArrow(file, f"leaf int, shelf int, id long, vector {kind}"))
    visits = staged(asked.mapInArrow(visit, f"leaves array<int>, id long, vector {kind}"))
    shelves = F.array_distinct(F.transform("leaves", lambda x: F.floor(x * SHELVES / tree.leaves).cast("int")))
    going = visits.withColumn("shelf", F.explode(shelves))
    # One number per shelf each: how many blocks its rows and its queries are cut into.
    cut = lambda df, name: df.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    blocks = F.broadcast(cut(filed, "row_blocks").join(cut(going, "query_blocks"), "shelf"))
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    block = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    left = (filed.join(blocks, "shelf").withColumn("r", block("row_blocks")).withColumn("q", every("query_blocks"))
            .select("shelf", "r", "q", "leaf", "id", "vector"))
    right = (going.join(blocks, "shelf").withColumn("q", block("query_blocks")).withColumn("r", every("row_blocks"))
             .select("shelf", "r", "q", "leaves", "id", "vector"))

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if own.num_rows and asking.num_rows:
            ids, there, leaf = own.column("id").to_numpy(), matrix(own.column("vector")), own.column("leaf").to_numpy()
            open_leaves = np.zeros(tree.leaves, dtype=bool)
            for at in range(0, asking.num_rows, 256):
                part = asking.slice(at, 256)
                wanted_rows = matrix(part.column("vector"))
                scores = wanted_rows @ there.T
                for k, (query, leaves) in enumerate(zip(part.column("id").to_pylist(), part.column("leaves").to_pylist())):
                    open_leaves[:] = False
                    open_leaves[leaves] = True
                    scores[k, ~open_leaves[leaf] | (ids == query)] = -np.inf
                    found, exact = _best(scores[k], ids, wanted_rows[k], there, nearest)
                    out.append((np.full(len(found), query), ids[found], exact))
        query_id, vec_id, score = (np.concatenate(column) for column in zip(*out))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    keys = ("shelf", "r", "q")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")
