"""Corpus operators against brute force, on small tables built here.

All texts, credentials and personal data below are made up for the tests.
"""

import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from breakline.llm import columns, mixing, packing, pii, quality, secrets, sentence_dedup, simhash, spans, toxicity, vector_search
from breakline.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def table(spark, texts):
    rng = random.Random(5)
    rows = [(i, t, "en", rng.choice(["b", "a", None, "é"]), None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    base = [prose(rng, rng.randint(30, 120)) for _ in range(60)]
    near = [t.replace(" ", "  ", 2).upper() + " end" * (i % 2) for i, t in enumerate(base[:20])]
    return [None, "", "one two", *base, *near, *base[:5], prose(rng, 20_000)]


def simhash_plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_plain(prints, radius):
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and root[j] > root[i]:
                    root[j], changed = root[i], True
    return root


def test_near_duplicates(spark, texts):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [simhash_plain(t) for t in texts]
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, groups_plain(prints, 3)))}


@pytest.mark.parametrize("bucket", [2048, 3])
def test_links_of_close_fingerprints(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(4):
            for _ in range(rng.randint(1, 4)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    prints = sorted(p - 2**63 for p in prints)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3)
    got = {r.node: r.component for r in connected_components(links).collect()}
    plain = groups_plain([p % 2**64 for p in prints], 3)
    assert [got.get(p, p) for p in prints] == [prints[r] for r in plain]


def test_rules_for_secrets_and_personal_data():
    rng = random.Random(4)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choices(["a", "b.", "@", "@x.", "1", "-", " ", "é", "x.y"], k=25))
        assert [s[1:] for s in pii.rule_spans(text) if s[0] == "email"] == [m.span() for m in email.finditer(text)]
    found = secrets.rule_spans('token = "abcdef123" AKIA' + "Z" * 16 + " " + "0a" * 12 + " secret: abc")
    assert [(k, b - a) for k, a, b in found] == [("assign", 18), ("access", 20), ("hex", 24)]
    assert pii.rule_spans("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]
    assert pii.rule_spans("+1 (017) 555-7713 a 256.1.1.1 b 4111 1111 1111 1111") == [("phone", 0, 17), ("card", 32, 51)]


def test_secret_network_learns_and_masks(spark):
    rng = random.Random(8)
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [f'{prose(rng, 9)} token = "{h}" {prose(rng, 9)} reference{i}number{i} end' for i, h in enumerate(hexes)]
    docs = table(spark, [None, "", *rows])
    model = secrets.fit_on_findings(secrets.labelled_findings(columns.bounded_sample(docs, 1000)))
    seen = [secrets.window(f"say {h.upper()} now", 4) for h in hexes[:5]]
    assert model is not None and model.probability(np.stack(seen)).shape == (5,)
    left = docs.select(spans.masked(F.col("text"), secrets.secrets(F.col("text"), model)).alias("t")).collect()
    assert left[0].t is None and left[1].t == "" and not any(h in r.t for r in left[2:] for h in hexes)


def test_quality_measures(spark, texts):
    repeated = ["a b c d e f g h " * 3, "x\ny\nx\n\n\n x", "# * a!! b!!"]
    docs = quality.with_words(table(spark, texts + repeated))
    found = quality.measures(F.col("text"), F.col("words"))
    for r in docs.select("text", *(m.alias(k) for k, m in found.items())).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in r.text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), sum(r.text.count(c) for c in "#*$%&|<>"))


def test_mix_meets_targets(spark, texts):
    docs = table(spark, texts)
    rows = mixing.words_taken(docs).toPandas()
    assert len(rows) == len(texts) and (rows["taken"] <= 3 * rows["size"]).all()
    assert rows.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(rows["size"].sum())
    by = rows.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["taken"] - by["target"]) <= 0.05 * by["target"] + 2).all()
    drawn = mixing.mixed(docs)
    assert drawn.columns == docs.columns
    assert sum(len(r.text.split()) for r in drawn.collect()) == pytest.approx(rows["taken"].sum(), rel=0.05)
    assert all(p % d for p in mixing.PRIMES for d in range(2, 46341))


def test_rows_without_an_id_of_their_own_stay(spark):
    rng = random.Random(15)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(i, t, "en", "web", 0, "") for i, t in [(None, a), (None, b), (1, c), (1, c), (1, d), (None, d)]]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, a), (None, b), (1, c), (1, d)])
    drawn = mixing.mixed(kept).collect()
    assert Counter(w for r in drawn for w in r.text.split()) == Counter(f"{a} {b} {c} {d}".split())


def test_packing_round_trip(spark, texts):
    rows = packing.pack(table(spark, texts)).collect()
    parts = sorted((p.doc_id, p.first_word, p.text) for r in rows for p in r.pieces)
    whole = {}
    for doc_id, _, text in parts:
        whole[doc_id] = whole.get(doc_id, "") + text
    assert whole == {i: t or "" for i, t in enumerate(texts)}
    for r in rows:
        assert r.n_words == sum(p.n_words for p in r.pieces) == sum(len(p.text.split()) for p in r.pieces)
        assert r.length == min(n for n in packing.LENGTHS if n >= r.n_words)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in rng.normal(0, 1, (300, 8))]
    vectors[7:60] = [vectors[5]] * 53
    vectors += [None, [1.0, None] * 4, [float("nan")] * 8, [1.0, 2.0], []]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, df.filter("vec_id % 50 = 0")).collect()
    whole = np.floor(256 * np.array(vectors[:300])).astype(int)
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: (r.query_id, r.rank)) if r.query_id == q] == best


def test_nearest_vectors_of_repeated_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), *[(1, [9.0, 0.0])] * 3, *((i, [9.0 - i, 0.0]) for i in range(2, 8))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = vector_search.nearest_vectors(df, df.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 1), (0, 3, 1), (0, 4, 2), (0, 5, 3)]


def test_repeated_passages(spark):
    rng = random.Random(6)
    sentence = lambda: prose(rng, rng.randint(5, 12)).capitalize() + ". "
    passage = "".join(sentence() for _ in range(8))
    own = ["".join(sentence() for _ in range(6)) for _ in range(12)]
    docs = table(spark, [None, "", *(a + passage + b for a, b in zip(own[::2], own[1::2])), own[0]])
    got = {r.doc_id: r.text for r in sentence_dedup.remove_repeated_passages(docs).collect()}
    assert got == {0: "", 1: "", 2: own[0] + passage + own[1], 8: "", **{i + 2: own[2 * i] + own[2 * i + 1] for i in range(1, 6)}}


def test_passages_inside_other_sentences(spark):
    rng = random.Random(13)
    passage = ". ".join(prose(rng, 18) for _ in range(3))
    texts = [f"{prose(rng, 3)} {passage} {prose(rng, 4)}.", f"{prose(rng, 5)} {passage} {prose(rng, 2)}."]
    left = sentence_dedup.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert left[0].text == texts[0] and len(left[1].text.split()) <= 7 + 2 * sentence_dedup.WINDOW


def test_any_fifty_shared_words_hold_a_run():
    rng = random.Random(14)
    found = lambda text: {run for run, _, _ in sentence_dedup.runs(*sentence_dedup.pieces(text.encode()))}
    for ends in (0, 0.05, 0.3):
        for _ in range(300):
            shared = " ".join(w + "." * (rng.random() < ends) for w in prose(rng, 50).split())
            assert found(f"{prose(rng, rng.randint(0, 30))} {shared} {prose(rng, 20)}") & found(f"{prose(rng, 9)}. {shared} {prose(rng, 30)}")


def test_repeated_rows_keep_their_passages(spark):
    rng = random.Random(12)
    text = "".join(prose(rng, 8) + ". " for _ in range(6))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in sentence_dedup.remove_repeated_passages(docs).collect())
    assert got == [(1, text), (1, text), (2, "")]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    insults = ["zorkhead", "blimpface", "quagtoad"]
    make = lambda bad: " ".join([prose(rng, 30), *(rng.sample(insults, 2) if bad else []), prose(rng, 30)])
    labelled = spark.createDataFrame([(make(i % 4 == 0), int(i % 4 == 0)) for i in range(400)], "text string, label int")
    model = toxicity.fit_toxicity(labelled)
    fresh = [(make(i % 2 == 0), i % 2 == 0) for i in range(60)]
    asked = spark.createDataFrame([*fresh, (None, False), ("", False)], "text string, bad boolean")
    scored = asked.select("bad", toxicity.toxicity(F.col("text"), model)["score"].alias("score")).collect()
    assert sum((r.score >= 0.3) == r.bad for r in scored) >= 59


@pytest.mark.parametrize("labels", [[], [(999, 1)], [(3, 0), (4, 0)], [(3, 1), (4, 1)]])
def test_documents_pass_without_labels_to_learn_from(spark, texts, labels):
    folder = tempfile.mkdtemp(prefix="bl-labels-")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, table(spark, texts), folder).count() == len(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    empty = [
        simhash.near_duplicates(docs),
        mixing.words_taken(docs),
        mixing.mixed(docs),
        packing.pack(docs),
        sentence_dedup.remove_repeated_passages(docs),
        vector_search.nearest_vectors(vectors, vectors),
    ]
    assert all(df.count() == 0 for df in empty)
    model = toxicity.fit_toxicity(spark.createDataFrame([], "text string, label int"))
    assert docs.select(toxicity.toxicity(F.col("text"), model)).count() == 0
    assert secrets.fit_on_findings(secrets.labelled_findings(docs)) is None
    assert pii.fit_span_classifier(docs) is None
