"""Ranked lexical search with an exact sparse ball tree.

A document's score for an item is the inner product of two sparse vectors: how
rare each term is, and how much of the document it makes up.  The documents of
a task are halved again and again into balls, each with a centre and a radius.
Both bound the inner product of everything inside, so the balls are opened in
the order of their bounds, and those below the k-th best score stay closed.
Bounds are rounded up; the scores themselves are whole numbers and exact.

Items are sent to the tasks in blocks of bounded size.  Each block passes over
the texts once, and keeps of every document only the terms that it asks for.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline.llm.columns import id_and_text
from breakline.session import materialize

#: Runs of letters, digits and non-ASCII characters, in lower-cased UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
#: Bytes of a text whose terms are listed at once.
PIECE = 1 << 20
#: Items that are searched in one pass over the documents.
ITEM_BLOCK = 1000
#: Documents in one tree, documents in a ball that is not halved, and numbers in all centres of a tree.
TREE_ROWS, LEAF_ROWS, CENTRE_CELLS = 8192, 64, 1 << 24


def count_terms(text: bytes) -> Counter:
    """How often each term occurs.  Only A-Z are lower-cased."""
    text, found, at = text.lower(), Counter(), 0
    while at < len(text):
        gap = GAP.search(text, at + PIECE)
        end = gap.end() if gap else len(text)
        found.update(TERM.findall(text, at, end))
        at = end
    return found


def impact(count: np.ndarray, length_part: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of its weight."""
    return 1_000_000_000 * count // (1000 * count + 12 * length_part)


class BallTree:
    """Sparse rows in nested balls.

    Row ``i`` has the ``lengths[i]`` next entries of ``terms`` and ``values``.
    Ball ``j`` holds the balls ``2j + 1`` and ``2j + 2``.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int) -> None:
        n = len(ids)
        depth = max(0, int(math.log2(max(1, min(n / LEAF_ROWS, CENTRE_CELLS / n_terms / 2)))))
        self.centres = np.zeros(((2 << depth) - 1, n_terms))
        self.radii = np.zeros(len(self.centres))
        row, ball = np.repeat(np.arange(n), lengths), np.zeros(n, int)
        squares = np.bincount(row, values.astype(float) ** 2, n)
        for level in range(depth + 1):
            width, first = 1 << level, (1 << level) - 1
            sizes = np.bincount(ball, minlength=width)
            cell = ball[row] * n_terms + terms
            centres = np.bincount(cell, values, width * n_terms).reshape(width, n_terms) / sizes[:, None]
            norms = (centres**2).sum(axis=1)[ball]
            away = squares - 2 * np.bincount(row, centres.ravel()[cell] * values, n) + norms
            away = np.maximum(away, 0) + 1e-9 * (squares + norms) + 1
            self.centres[first : first + width] = centres
            np.maximum.at(self.radii[first : first + width], ball, np.sqrt(away))
            if level < depth:
                ball = 2 * ball + self._far_half(row, ball, sizes, cell, values, away, centres)
        order = np.argsort(ball, kind="stable")
        starts = np.concatenate([[0], np.cumsum(lengths)])
        entries = np.repeat(starts[order] - np.concatenate([[0], np.cumsum(lengths[order])[:-1]]), lengths[order])
        entries += np.arange(len(terms))
        self.ids, self.terms, self.values = ids[order], terms[entries], values[entries]
        self.starts = np.concatenate([[0], np.cumsum(lengths[order])])
        self.rows = np.concatenate([[0], np.cumsum(np.bincount(ball, minlength=1 << depth))])
        self.first_leaf = (1 << depth) - 1

    @staticmethod
    def _far_half(row, ball, sizes, cell, values, away, centres) -> np.ndarray:
        """1 for the half of each ball's rows that lies towards its farthest row."""
        ends = np.cumsum(sizes)
        farthest = np.zeros(len(ball), bool)
        farthest[np.lexsort((away, ball))[ends - 1]] = True
        towards = -centres.ravel()
        mine = farthest[row]
        towards[cell[mine]] += values[mine]
        side = np.bincount(row, towards[cell] * values, len(ball))
        place = np.empty(len(ball), int)
        place[np.lexsort((side, ball))] = np.arange(len(ball))
        return (place - (ends - sizes)[ball] >= sizes[ball] // 2).astype(int)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Offer ``best`` every row that can be among the highest scores."""
        centres = self.centres[:, terms]
        reach = np.sqrt((centres > 0) @ (weights.astype(float) ** 2))
        bounds = (centres @ weights + self.radii * reach) * (1 + 1e-9) + 1
        dense = np.zeros(self.centres.shape[1], np.int64)
        dense[terms] = weights
        balls = [(-bounds[0], 0)]
        while balls and -balls[0][0] >= best.least:
            _, ball = heapq.heappop(balls)
            if ball < self.first_leaf:
                for half in (2 * ball + 1, 2 * ball + 2):
                    heapq.heappush(balls, (-bounds[half], half))
            else:
                low, high = self.rows[ball - self.first_leaf : ball - self.first_leaf + 2]
                start, end = self.starts[low], self.starts[high]
                products = dense[self.terms[start:end]] * self.values[start:end]
                best.add(self.ids[low:high], np.add.reduceat(products, self.starts[low:high] - start))


class Best:
    """The ``k`` highest scores above 0 so far, equal ones by ascending id."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.least = self.scores[-1]


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` highest-scoring documents of every item.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores
    above 0; equal scores go by ascending id.  Null and texts without a term
    match nothing.  Every row of ``docs`` counts as a document, repeated ones
    too; rows with a null id count in the statistics but are not returned.
    Items repeated exactly count once.  Ids are whole numbers.  Other columns
    are ignored.
    """
    texts = id_and_text(docs, id_col, text_col, as_bytes=True)
    asked = materialize(id_and_text(items, item_col, text_col, as_bytes=True).distinct())
    blocks = 1 + asked.count() // ITEM_BLOCK
    parts = []
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)) == block).collect()
        found = _search(texts, [(r["doc_id"], count_terms(bytes(r["text"]))) for r in own], k)
        parts.append(materialize(found) if blocks > 1 else found)
    found = reduce(DataFrame.unionAll, parts)
    best = Window.partitionBy("item_id", "item").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(texts: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """Each task's ``k`` best documents for one block of items."""
    numbers = {term: i for i, term in enumerate(sorted({t for _, counts in items for t in counts}))}
    counted = materialize(texts.mapInArrow(_counter(numbers), "doc_id long, size long, terms array<int>, counts array<long>"))
    n_docs, n_terms = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    spread = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.full(len(numbers), math.floor(1000 * math.log(2 * n_docs + 2)))
    for term, n in spread:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    asked = []
    for number, (item_id, counts) in enumerate(items):
        terms = np.array([numbers[t] for t in counts], int)
        asked.append((item_id, number, terms, weights[terms] * np.array(list(counts.values()), np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in asked]
        for ids, sizes, lengths, terms, counts in _chunks(batches):
            length_part = np.array([75 + 25 * n * n_docs // n_terms for n in sizes.tolist()], np.int64)
            tree = BallTree(ids, lengths, terms, impact(counts, np.repeat(length_part, lengths)), len(numbers))
            for (_, _, own, weight), found in zip(asked, best):
                if len(own):
                    tree.search(own, weight, found)
        for (item_id, number, _, _), found in zip(asked, best):
            n = len(found.ids)
            columns = [pa.array([item_id] * n, pa.int64()), pa.array([number] * n, pa.int64()), pa.array(found.ids), pa.array(found.scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "item", "doc_id", "score"])

    rows = counted.filter("doc_id is not null and size(terms) > 0")
    return rows.mapInArrow(run, "item_id long, item long, doc_id long, score long")


def _counter(numbers: dict[bytes, int]):
    """Counts all terms of each text, and separately those that are asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, starts, terms, counts = [], [0], [], []
            for text in batch.column(1):
                found = count_terms(text.as_py())
                own = [(numbers[t], n) for t, n in found.items() if t in numbers]
                sizes.append(found.total())
                terms.extend(t for t, _ in own)
                counts.extend(n for _, n in own)
                starts.append(len(terms))
            starts = pa.array(starts, pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(x, t)) for x, t in ((terms, pa.int32()), (counts, pa.int64()))]
            columns = [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "counts"])

    return run


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, sizes, numbers of terms, terms and counts of up to ``TREE_ROWS`` rows."""
    for batch in batches:
        for at in range(0, len(batch), TREE_ROWS):
            ids, sizes, terms, counts = batch.slice(at, TREE_ROWS).columns
            flat = [x.flatten().to_numpy() for x in (terms, counts)]
            yield ids.to_numpy(), sizes.to_numpy(), terms.value_lengths().to_numpy(), *flat
