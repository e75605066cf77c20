"""The parts of each method that save work or shape the output do so.

All texts and credentials below are made up for the tests.
"""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from breakline.llm import jobs, mixing, packing, pii, quality, secrets, vector_search


def test_a_new_sequence_is_as_long_as_the_rest_can_fill():
    # With 2040 words placed, only 1500 of the rest fit into 4096.
    assert packing.best_fit([2040, 1500, 1500])[0] == (2048, [0])
    assert packing.best_fit([2040, 1500, 550])[0] == (4096, [0, 1, 2])
    rng = random.Random(3)
    sizes = [rng.choice([0, rng.randint(1, 4096), rng.randint(1, 300)]) for _ in range(2000)]
    packed = packing.best_fit(sizes)
    assert sorted(i for _, items in packed for i in items) == list(range(2000))
    assert all(sum(sizes[i] for i in items) <= length for length, items in packed)


def test_cascade_stops_at_the_first_rejection(spark):
    # A measure that would fail if it were computed for the short text.
    rows = quality.with_words(spark.createDataFrame([(1, "short"), (2, " ".join(f"word{i}" for i in range(30)))], "doc_id int, text string"))
    found = quality.measures(F.col("text"), F.col("words"))
    found["n_echoes"] = F.when(F.size("words") < 20, F.raise_error(F.lit("computed"))).otherwise(found["n_echoes"])
    order = ["too_short", *(r for r in quality.RULES if r != "too_short")]
    assert [r[0] for r in rows.select(quality.rejected_by(found, order)).collect()] == ["too_short", None]
    assert sorted(quality.rule_order(rows)) == sorted(quality.RULES)


def test_quality_verdicts_on_repeated_and_missing_texts(spark, tmp_path):
    texts = [None, "", "one two", " ".join(f"word{i}" for i in range(40)), "again and again " * 20, "Stop!! " * 5 + " ".join(f"w{i}" for i in range(25))]
    rows = [(i, t) for i, t in enumerate(texts)] * 2
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = defaultdict(set)
    for r in jobs.quality_verdicts(spark, str(tmp_path)).collect():
        found[r.doc_id].add((r.base_failed, r.kept))
    assert found == {0: {(True, False)}, 1: {(True, False)}, 2: {(True, False)}, 3: {(False, True)}, 4: {(True, False)}, 5: {(False, False)}}


def test_mix_is_written_shard_after_shard(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 40)
    docs = spark.createDataFrame([(i, " ".join(f"{s}{i}w{k}" for k in range(50)), s) for i in range(60) for s in "ab"], "doc_id long, text string, source string")
    plan = mixing.draws(mixing.source_targets(mixing.sizes(docs)))
    assert plan.select("shard").distinct().count() > 1
    per_source = mixing.mixed(docs).groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()
    want = {r.source: r.target for r in mixing.source_targets(mixing.sizes(docs)).collect()}
    assert {r.source: r.n for r in per_source} == pytest.approx(want, rel=0.05)


def test_cells_bound_every_component():
    rng = np.random.default_rng(4)
    for vectors in (rng.integers(-300, 300, (50, 8)).astype(float), np.full((3, 4), 7.0), np.array([[1e15, -5.0], [3.0, 2.0]])):
        low, cells, width = vector_search.approximated(vectors)
        assert cells.dtype == np.uint8
        gap = vectors - (low + cells * width)
        assert (gap >= -1e-9 * (abs(low) + width)).all() and (gap <= width * (1 + 1e-9)).all()


def test_equal_ballots_weigh_by_their_number():
    rng = np.random.default_rng(8)
    ballots = rng.integers(-1, 2, (12, 4))
    counts = rng.integers(1, 3000, 12)
    chance, right = pii.estimate_truth(ballots, counts)
    each, same = pii.estimate_truth(np.repeat(ballots, counts, axis=0), np.ones(counts.sum()))
    assert np.allclose(np.repeat(chance, counts), each) and np.allclose(right, same)


def test_threshold_finds_the_asked_share_of_secrets():
    # Secrets and harmless tokens differ only by chance, so few scores reach one half.
    rng = np.random.default_rng(5)
    windows = rng.integers(97, 123, (600, secrets.BEFORE + secrets.AFTER)).astype(np.uint8)
    labels = (rng.random(600) < 0.2).astype(int)
    model = secrets.fit_secret_model(windows, labels, recall=0.98, epochs=2)
    assert (model.probability(windows[labels == 1]) >= model.threshold).mean() > 0.9
