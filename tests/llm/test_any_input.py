"""Inputs that once broke a corpus operator.  All texts are made up for the tests."""

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from breakline.llm import mixing, suffix_dedup, toxicity
from breakline.llm.spans import Cover
from tests.llm.test_suffix_dedup import expected


def test_common_boilerplate_in_a_small_table(spark):
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    shared = letters(150)
    texts = [letters(60) + shared + letters(60) for _ in range(1300)] + ["x" + letters(20) + shared * 2, shared * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    assert got == dict(enumerate(expected([t.encode() for t in texts], suffix_dedup.LENGTH)))


def segments_plain(scores):
    """Split at the best sum, then left and right of it."""
    sums = [0.0]
    for s in scores:
        sums.append(sums[-1] + s - toxicity.NEUTRAL)

    def inside(low, high):
        pairs = [(sums[b] - sums[a], -(b - a), -a) for a in range(low, high) for b in range(a + 1, high + 1)]
        best = max(pairs, default=(0, 0, 0))
        if best[0] <= 1e-12:
            return []
        a, b = -best[2], -best[2] - best[1]
        return [*inside(low, a), (a, b), *inside(b, high)]

    return inside(0, len(scores))


def test_toxic_segments_are_maximal_and_found_in_linear_time():
    rng = random.Random(7)
    for _ in range(200):
        scores = [rng.choice([0, 0, rng.uniform(-3, 3)]) for _ in range(rng.randint(0, 14))]
        assert [(a, b) for a, b, _ in toxicity.segments(scores)] == segments_plain(scores)
    start = time.time()
    falling = [x for i in range(200_000) for x in (9.0, -9.0 - i % 3)]
    assert len(toxicity.segments(falling)) == 200_000
    assert len(toxicity.segments([9.0 if i % 2 else -0.5 for i in range(400_000)])) == 1
    assert time.time() - start < 20


def test_cover_finds_every_overlap():
    rng = random.Random(1)
    for _ in range(300):
        spans = [("k", a, a + rng.randint(1, 9)) for a in rng.choices(range(40), k=rng.randint(0, 6))]
        a = rng.randint(0, 45)
        b = a + rng.randint(1, 9)
        assert Cover(spans).overlaps(a, b) == any(x < b and a < y for _, x, y in spans)


@pytest.mark.parametrize("count", [5, 1000, 2**31 - 2, 2**33 + 7])
def test_block_order_is_a_permutation_at_any_size(spark, count):
    index = F.col("id") + F.lit(max(0, count - 1000))
    places = spark.range(min(count, 1000)).select(mixing._permuted(index, F.lit(count).cast("long"), F.lit(3)).alias("at"))
    found = [r["at"] for r in places.collect()]
    assert len(set(found)) == len(found) and 0 <= min(found) and max(found) < count


def test_a_column_named_like_the_row_key_keeps_its_values(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(80)), "s", f"mine {i}") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows
    assert {(r["doc_id"], r["_row"]) for r in mixing.mixed(docs).collect()} == {(i, f"mine {i}") for i in range(4)}
