"""Lexical search, vector search and conversation prefixes against plain versions.

All texts, vectors and chat turns below are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from breakline.llm import lexical_search, near_vectors, prefix_trie

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").translate(LOWER)))


def ranked_plain(docs, items, k):
    counted = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    spread = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            if c and doc is not None:
                m = 75 + 25 * c.total() * n_docs // total
                weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1)))
                score = sum(n * weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, n in terms(text).items() if t in c)
                scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def some_texts(rng, n):
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 4))) for _ in range(300)]
    return [" ".join(rng.choices(words[i % 3 * 100 :][:100], k=rng.randint(1, 60))).title() for i in range(n)]


def test_lexical_search(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_ROWS", 4)
    monkeypatch.setattr(lexical_search, "PIECE", 50)
    rng = random.Random(3)
    texts = some_texts(rng, 200)
    docs = list(enumerate([None, "", "...", *texts, *texts[:5] * 4, "aa-BB,aa " * 3000])) + [(None, texts[0]), (7, texts[4])]
    items = list(enumerate([None, "?", "nowhere", *texts[:30], "É aa aa BB", texts[3]]))
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    asked = spark.createDataFrame([(*i, "clash") for i in items + items[5:6]], "item_id long, text string, doc_id string")
    found = sorted(tuple(r) for r in lexical_search.rank_documents(rows, asked, k=6).collect())
    assert found == ranked_plain(docs, items, 6)
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 10)
    assert sorted(tuple(r) for r in lexical_search.rank_documents(rows, asked, k=6).collect()) == found


def test_lexical_search_on_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "aa")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items).count() == 0
    full = spark.createDataFrame([(1, "aa")], "doc_id long, text string")
    assert lexical_search.rank_documents(full, items.limit(0)).count() == 0


def test_ball_tree_leaves_most_balls_closed():
    rng = np.random.default_rng(1)
    groups = np.repeat(np.arange(32), 64)
    entries = np.sort(rng.permuted(np.tile(np.arange(20), (len(groups), 1)), axis=1)[:, :8], axis=1) + 20 * groups[:, None]
    values = rng.integers(400_000, 1_000_000, entries.size)
    ids = np.arange(len(groups))
    tree = lexical_search.BallTree(ids, np.full(len(ids), 8), entries.ravel(), values, 20 * 32)
    opened = []

    class Counted(lexical_search.Best):
        def add(self, ids, scores):
            opened.append(len(ids))
            super().add(ids, scores)

    best = Counted(5)
    own = np.arange(100, 110)
    tree.search(own, np.full(10, 7), best)
    scores = (np.isin(entries, own) * values.reshape(entries.shape) * 7).sum(axis=1)
    assert best.scores.tolist() == sorted(scores.tolist(), reverse=True)[:5]
    assert sum(opened) < len(ids) / 4


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    clusters = rng.normal(size=(12, 16))
    near = [clusters[i % 12] + 0.4 * rng.normal(size=16) for i in range(1500)]
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    rows += [(2000 + i, near[0].tolist()) for i in range(300)] + [(1, near[1].tolist())]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16]
    rows += [(3000 + 100 * i, v) for i, v in enumerate(odd)] + [(4000 + i, [1.0, float(i)]) for i in range(5)]
    return rows


@pytest.mark.parametrize("slices", [1000, 40])
def test_near_vectors(spark, vectors, monkeypatch, slices):
    monkeypatch.setattr(near_vectors, "SLICE_ROWS", slices)
    monkeypatch.setattr(near_vectors, "SLICE_QUERIES", slices)
    table = spark.createDataFrame([(*r, "clash") for r in vectors], "vec_id long, embedding array<float>, leaf string")
    found = defaultdict(list)
    for r in near_vectors.nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["score"], r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    usable = {i: np.float32(v).astype(float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)}
    assert set(found) == {i for i in usable if i % 20 == 0}
    hits = wanted = 0
    for query, got in found.items():
        others = [i for i in usable if i != query and len(usable[i]) == len(usable[query])]
        truth = sorted((float(np.sqrt(((usable[i] - usable[query]) ** 2).sum())), i) for i in others)
        assert got == sorted(got) and len(got) == min(10, len(truth))
        exact = {i: d for d, i in truth}
        assert all(abs(exact[i] - d) < 1e-9 for d, i in got)
        hits += len({i for _, i in got} & {i for _, i in truth[:10]})
        wanted += min(10, len(truth))
    assert hits >= 0.9 * wanted
    assert [i for _, i in found[2000]] == [0, *range(2001, 2010)]


def test_near_vectors_on_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert near_vectors.nearest_vectors(empty, empty).count() == 0
    assert near_vectors.nearest_vectors(one, one).count() == 0


def test_tree_visits_fewer_leaves_for_grouped_vectors(spark, vectors):
    rows = np.array([v for i, v in vectors if i < 1500 and v and len(v) == 16], float)
    tree = near_vectors.KMeansTree(rows)
    filed = tree.file(rows)
    assert sorted(tree.visit(rows[0])) == list(range(tree.leaves)) and set(filed) <= set(range(tree.leaves))
    first = [next(tree.visit(v)) == leaf for v, leaf in zip(rows[:100], filed)]
    assert sum(first) > 50


def tree_plain(turns, ids):
    said = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(rows)) for c, rows in said.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(own) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(map(str, sorted(c for c in own if paths[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(own), len(node), parent, len(own), len(below), leaves[node], saved[node], digest))
    return sorted(out, key=str)


def test_prefix_tree(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 7)
    rng = random.Random(9)
    turns = []
    for conv in range(150):
        length = rng.choice([1, 3, 4, 5, 9, 12])
        opening = rng.choice([0, 2, 4, 6, 12])
        says = lambda t: f"turn {t}" if t < opening else f"{conv} 说 {t}"
        turns += [(conv, 10 * t, ["user", "assistant"][t % 2], says(t)) for t in range(length)]
    turns += [(200 + i, t, "user", f"turn {t}") for i in range(60) for t in range(4)]
    turns += [(300, None, None, None), (300, 1, "user", ""), (301, None, "", ""), (302, 5, "user", "twice"), (302, 5, "user", "twice")]
    turns += [(303, t, "user", "long " * (t % 7)) for t in range(700)] + [(None, 0, "user", "nobody's")]
    rng.shuffle(turns)
    schema = "conv_id long, turn long, role string, text string, depth string"
    table = spark.createDataFrame([(*t, "clash") for t in turns], schema).repartition(5)
    ids = [*range(0, 150, 10), 900, 901]
    found = prefix_trie.prefix_tree(table, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == tree_plain(turns, ids)


def test_prefix_tree_on_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_tree(empty).count() == 0
