"""Approximate nearest vectors by Euclidean distance, with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is then filed in the
leaf it falls into.  A query opens branches in the order of their distance, from
a priority queue, and so reaches the leaves best first.  How many leaves to
visit is calibrated: for a bounded number of queries the true neighbours are
found among all vectors, and the visits are widened until the leaves hold the
wanted share of them.

Leaves and their queries are joined in slices of bounded size, so a crowded
leaf is searched by many tasks.  Of equal vectors only the smallest ids can be
among the nearest, so only those are searched; copies cost no comparisons.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline.session import materialize

#: Vectors that the tree is fitted on, branches of a node, and sampled vectors in a leaf.
#: Together they bound the leaves, and with them the rows that a query is sent out in.
FIT_ROWS, BRANCHES, LEAF_ROWS = 10_000, 8, 60
#: Queries whose true neighbours calibrate the number of visits, and the share to be found.
CALIBRATION_QUERIES, RECALL = 200, 0.95
#: Vectors and queries that one task compares at once.
SLICE_ROWS, SLICE_QUERIES = 20_000, 5_000


class KMeansTree:
    """Centres in a tree; a leaf has no branches and a number of its own."""

    def __init__(self, sample: np.ndarray) -> None:
        self.centres, self.branches, self.leaf_of, self.leaves = [], [], [], 0
        self._grow(sample, np.random.default_rng(0))

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.branches)
        self.branches.append([])
        self.centres.append(np.empty((0, rows.shape[1])))
        self.leaf_of.append(-1)
        centres, nearest = _k_means(rows, rng) if len(rows) > LEAF_ROWS else (rows[:1], np.zeros(len(rows), int))
        if len(centres) < 2:
            self.leaf_of[node], self.leaves = self.leaves, self.leaves + 1
        else:
            self.centres[node] = centres
            self.branches[node] = [self._grow(rows[nearest == i], rng) for i in range(len(centres))]
        return node

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf into which each row falls, always by the nearest branch."""
        leaves, todo = np.empty(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if self.leaf_of[node] >= 0:
                leaves[own] = self.leaf_of[node]
            elif len(own):
                nearest = _squares(rows[own], self.centres[node]).argmin(axis=1)
                todo += [(branch, own[nearest == i]) for i, branch in enumerate(self.branches[node])]
        return leaves

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, in the order in which their branches come up as the nearest."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf_of[node] >= 0:
                yield self.leaf_of[node]
            for branch, away in zip(self.branches[node], ((self.centres[node] - query) ** 2).sum(axis=1)):
                heapq.heappush(queue, (away, branch))


def _squares(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances, up to rounding."""
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ others.T + (others**2).sum(axis=1)


def _k_means(rows: np.ndarray, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres that have rows, and the nearest one of each row."""
    centres = np.unique(rows[rng.choice(len(rows), BRANCHES, replace=False)], axis=0)
    for _ in range(rounds):
        _, nearest = np.unique(_squares(rows, centres).argmin(axis=1), return_inverse=True)
        sizes = np.bincount(nearest)
        centres = np.stack([np.bincount(nearest, column, len(sizes)) for column in rows.T], axis=1) / sizes[:, None]
    return centres, nearest


def nearest(rows: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, k: int, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest rows but the query's own: their places and distances.

    ``squares`` are rounded squared distances.  They choose the rows whose exact
    distance is worked out.
    """
    squares = np.where(ids == query_id, np.inf, squares)
    if len(squares) > k:
        slack = 1e-9 * (1 + float(query @ query) + np.abs(squares[np.isfinite(squares)]).max(initial=0))
        places = np.flatnonzero(squares <= np.partition(squares, k - 1)[k - 1] + slack)
    else:
        places = np.arange(len(squares))
    places = places[ids[places] != query_id]
    away = np.sqrt(((rows[places] - query) ** 2).sum(axis=1))
    best = np.lexsort((ids[places], away))[:k]
    return places[best], away[best]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` of the rows that can be compared, repeated rows once."""
    vector = table[vector_col].cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = table[id_col].isNotNull() & F.exists(vector, lambda x: x != 0) & ~F.exists(vector, bad)
    return table.filter(usable).select(table[id_col].cast("long").alias("vec_id"), vector.alias("vector")).distinct()


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = RECALL,
    fit_rows: int = FIT_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for every query, its own id left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the distance as
    ``score``; ties go to the smaller id.  About ``recall`` of the true
    neighbours are found.  Far more than a million vectors in clear groups are
    searched faster with a tree of more leaves, from more ``fit_rows``.  Null and zero vectors, and those with a null or
    non-finite component, take no part.  Vectors are compared with those of
    their own number of components.  Repeated rows count once.  Queries that
    share an id share one list.  Other columns are ignored.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = materialize(rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"))
    asked = materialize(usable_vectors(queries, id_col, vector_col))
    trees = fit_trees(rows, fit_rows)
    filed = materialize(rows.mapInArrow(_filer(trees), "vec_id long, vector array<double>, size int, leaf long"))
    visits = calibrated_visits(filed, asked, trees, k, recall)
    routed = asked.mapInArrow(_router(trees, visits), "vec_id long, vector array<double>, size int, leaf long")
    found = _compare(filed, materialize(routed), k)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def fit_trees(rows: DataFrame, fit_rows: int) -> dict[int, KMeansTree]:
    """A tree per number of components, from a sample of ``fit_rows`` vectors."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(fit_rows).toPandas()["vector"]
    sizes = sample.map(len)
    return {size: KMeansTree(np.stack(list(sample[sizes == size]))) for size in set(sizes)}


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of components, ids and vectors of a batch's rows, for each number."""
    ids, lists = batch.column(0).to_numpy(), batch.column(1)
    lengths = lists.value_lengths().to_numpy()
    for size in np.unique(lengths).tolist():
        own = lengths == size
        yield size, ids[own], lists.filter(pa.array(own)).flatten().to_numpy().reshape(-1, size)


def _placed(ids: np.ndarray, rows: np.ndarray, leaves: np.ndarray) -> pa.RecordBatch:
    starts = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    vectors = pa.ListArray.from_arrays(starts, pa.array(rows.ravel()))
    columns = [pa.array(ids), vectors, pa.array(np.full(len(rows), rows.shape[1], np.int32)), pa.array(leaves, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "size", "leaf"])


def _filer(trees: dict[int, KMeansTree]):
    """Files each vector in its leaf; sizes that the sample lacked have one leaf."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, ids, rows in _by_size(batch):
                yield _placed(ids, rows, trees[size].file(rows) if size in trees else np.zeros(len(rows), np.int64))

    return run


def _router(trees: dict[int, KMeansTree], visits: int):
    """Sends each query to the leaves that it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, ids, rows in _by_size(batch):
                for query_id, query in zip(ids, rows):
                    leaves = [leaf for leaf, _ in zip(trees[size].visit(query), range(visits))] if size in trees else [0]
                    yield _placed(np.repeat(query_id, len(leaves)), np.tile(query, (len(leaves), 1)), np.array(leaves))

    return run


def calibrated_visits(filed: DataFrame, asked: DataFrame, trees: dict[int, KMeansTree], k: int, recall: float) -> int:
    """How many leaves to visit until ``recall`` of the true neighbours are found.

    The truth comes from comparing a sample of the queries with all vectors.
    """
    sample = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).collect()
    queries = [(r["vec_id"], np.array(r["vector"])) for r in sample if len(r["vector"]) in trees]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, ids, rows in _by_size(batch.select(["vec_id", "vector"])):
                leaves = batch.column("leaf").filter(pa.array(batch.column("size").to_numpy() == size)).to_numpy()
                for number, (query_id, query) in enumerate(queries):
                    if len(query) == size:
                        places, away = nearest(rows, ids, query, query_id, k, _squares(rows, query[None])[:, 0])
                        columns = [np.full(len(places), number), ids[places], leaves[places], away]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "vec_id", "leaf", "score"])

    best = Window.partitionBy("query").orderBy("score", "vec_id")
    truth = filed.mapInArrow(run, "query long, vec_id long, leaf long, score double")
    truth = truth.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query", "leaf").collect()
    orders = [{leaf: i for i, leaf in enumerate(trees[len(query)].visit(query), 1)} for _, query in queries]
    needed = sorted(orders[r["query"]][r["leaf"]] for r in truth)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def _compare(filed: DataFrame, routed: DataFrame, k: int) -> DataFrame:
    """Each slice's ``k`` nearest vectors of every query that visits its leaf."""
    leaf = ["size", "leaf"]
    count = lambda df, name, rows: df.groupBy(*leaf).agg((F.count(F.lit(1)) / rows).cast("int").alias(name))
    # One row per leaf of the tree, so these are small whatever the input.
    slices = F.broadcast(materialize(count(filed, "parts", SLICE_ROWS).join(count(routed, "query_parts", SLICE_QUERIES), leaf)))
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), F.col(parts) + 1).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts)))
    rows = filed.join(slices, leaf).withColumn("part", own("parts")).withColumn("query_part", every("query_parts"))
    queries = routed.join(slices, leaf).withColumn("query_part", own("query_parts")).withColumn("part", every("parts"))
    key = [*leaf, "part", "query_part"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        (ids, rows), (query_ids, queries) = (_matrix(x) for x in (left, right))
        found = []
        for at in range(0, len(queries), 100):
            block = _squares(queries[at : at + 100], rows)
            found += [nearest(rows, ids, q, i, k, s) for i, q, s in zip(query_ids[at:], queries[at:], block)]
        places, away = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": np.repeat(query_ids, [len(p) for p, _ in found]), "vec_id": ids[places], "score": away})

    pairs = rows.select("vec_id", "vector", *key).groupBy(*key).cogroup(queries.select("vec_id", "vector", *key).groupBy(*key))
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    return pairs.applyInArrow(lambda a, b: run(a, b) if len(a) and len(b) else empty, "query_id long, vec_id long, score double")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    return table["vec_id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(table), -1)
