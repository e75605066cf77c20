"""Exact nearest vectors by inner product, with vector-approximation files.

Every candidate vector is reduced to coarse cells, one byte per component.
The cells alone, in single precision, bound its inner product with a query from
both sides.  Exact
products are computed only in the order of the upper bounds, until the next
bound is below the k-th best product: then the answer is certain.

Queries are sent to the tasks in blocks of bounded size; each block passes
over the candidates once, and each task returns its k best per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline.session import materialize

#: Queries per pass over the candidates.
QUERY_BLOCK = 20_000
#: Width of a cell is the component range of a batch divided by this.
CELLS = 200


def approximated(vectors: np.ndarray) -> tuple[float, np.ndarray, float]:
    """The lowest component, the cell of each component as a byte, and the cells' width."""
    low = float(vectors.min())
    width = (float(vectors.max()) - low) / CELLS or 1.0
    return low, np.minimum((vectors - low) / width, 255).astype(np.uint8), width


class Nearest:
    """The best ``k`` candidates so far of every query of one block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = [np.empty(0)] * len(ids)
        self.found = [np.empty(0, ids.dtype)] * len(ids)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take a batch of candidates into account."""
        low, cells, width = approximated(vectors)
        wide = cells.astype(np.float32)
        for at in range(0, len(self.ids), 128):
            block = self.queries[at : at + 128]
            total = np.abs(block).sum(axis=1)
            middle = (block.astype(np.float32) @ wide.T) * width + (block.sum(axis=1) * (low + width / 2))[:, None]
            # Half a cell, and what single precision may lose over all components.
            slack = total * width * (0.5 + 256 * (block.shape[1] + 4) * 2.0**-23) + 1e-9 * total * (abs(low) + width)
            for i, (products, error) in enumerate(zip(middle, slack), at):
                self._refine(i, ids, vectors, products + error, products - error)

    def _refine(self, i: int, ids: np.ndarray, vectors: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        other = ids != self.ids[i]
        least = self._kth(self.scores[i])
        if other.sum() > self.k:
            least = max(least, np.partition(lower[other], -self.k)[-self.k])
        left = np.flatnonzero(other & (upper >= least))
        left = left[np.argsort(-upper[left], kind="stable")]
        at, step = 0, 4 * self.k
        while at < len(left) and upper[left[at]] >= self._kth(self.scores[i]):
            rows = left[at : at + step]
            scores = np.concatenate([self.scores[i], vectors[rows] @ self.queries[i]])
            found = np.concatenate([self.found[i], ids[rows]])
            best = np.lexsort((found, -scores))[: self.k]
            self.scores[i], self.found[i] = scores[best], found[best]
            at, step = at + step, 2 * step

    def _kth(self, scores: np.ndarray) -> float:
        return scores[-1] if len(scores) == self.k else -np.inf


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``.

    Rows with a null id, a null or empty vector, or a null or non-finite
    component are left out.
    """
    vector = F.transform(table[vector_col], lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = table[id_col].isNotNull() & (F.size(table[vector_col]) > 0) & ~F.exists(table[vector_col], bad)
    return table.filter(usable).select(table[id_col].cast("long").alias("vec_id"), vector.alias("vector"))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the integer
    ``score``; ties go to the smaller id.  A query never finds rows with its
    own id, and only rows of its own number of components.  Repeated rows count
    each as candidates, but once as queries.  Queries that share an id share one
    list.  Products are exact below 2**53.
    """
    rows = whole_vectors(vectors, id_col, vector_col, scale)
    asked = materialize(whole_vectors(queries, id_col, vector_col, scale).distinct())
    blocks = 1 + asked.count() // QUERY_BLOCK
    parts = []
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        found = _search(rows, own["vec_id"].to_numpy(np.int64), own["vector"].tolist(), k)
        parts.append(materialize(found) if blocks > 1 else found)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.unionAll, parts).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, ids: np.ndarray, vectors: list, k: int) -> DataFrame:
    """Each task's best ``k`` candidates for one block of queries."""
    sizes = np.array([len(v) for v in vectors], int)
    groups = {n: (ids[sizes == n], np.array([v for v in vectors if len(v) == n], float)) for n in set(sizes.tolist())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = {n: Nearest(own, queries, k) for n, (own, queries) in groups.items()}
        for batch in batches:
            found, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths = lists.value_lengths().to_numpy()
            for n in set(lengths.tolist()) & set(nearest):
                own = lists.filter(pa.array(lengths == n)).flatten().to_numpy().reshape(-1, n)
                nearest[n].add(found[lengths == n], own)
        for x in nearest.values():
            counts = [len(f) for f in x.found]
            columns = [np.repeat(x.ids, counts), np.concatenate(x.found), np.concatenate(x.scores).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, "query_id long, vec_id long, score long")
