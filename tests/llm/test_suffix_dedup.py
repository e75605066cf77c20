"""Recurring strings against a brute-force count of every substring."""

import random
from collections import Counter

import pytest

from breakline.llm import suffix_dedup


def expected(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)


def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(60)
    mixed = [f"{prose(rng.randint(0, 40))} {passage[: rng.randint(150, 320)]} {prose(rng.randint(0, 40))}" for _ in range(40)]
    return [None, "", "short", passage, passage, "ab " * 300, "x" * 500, prose(400), *mixed, *mixed[:3]]


@pytest.mark.parametrize("crowd", [1000, 4])
def test_matches_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "SHARD_CONTEXTS", crowd)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 3000)
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    plain = [(t or "").encode() for t in texts()]
    assert got == dict(enumerate(expected(plain, suffix_dedup.LENGTH)))


def test_suffix_array_and_prefixes():
    import numpy as np

    for text in (b"a", b"banana", b"abab" * 20, b"\0\0\1\0\0", bytes(random.Random(1).choices(b"ab", k=300))):
        order, rank = suffix_dedup.suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffix_dedup.common_prefixes(text, order, rank)
        for r in range(1, len(text)):
            a, b = text[order[r - 1] :], text[order[r] :]
            assert shared[r] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_strings(docs).collect() == []
