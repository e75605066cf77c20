"""Toxicity scores from maximum-scoring segments of token log-odds.

Fitting compares the tokens of toxic and clean labelled texts: words, and the
beginnings that inflected words share.  A token's weight is its log-odds under
an informative Dirichlet prior (the pooled frequencies), moved towards zero by
its uncertainty, so that rare words stay neutral.  Scoring scans a text once and finds every maximal run of words whose
weights sum highest, with a small cost for each neutral word.  Extreme-value
statistics tell how often clean text of that length would reach such a sum;
the evidence of all significant passages is added up and turned into a
probability by a logistic curve fitted on the same labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakline.llm.logistic import fit_logistic
from breakline.session import materialize

_WORD = re.compile(r"\w+")
#: Cost of a neutral word inside a passage.
NEUTRAL = 1.0
#: Total weight of the Dirichlet prior, in tokens.
PRIOR = 20_000.0
#: Lengths of the word beginnings that count as tokens of their own.
BEGINNINGS = (3, 5, 7)
#: Standard errors by which a word's log-odds is moved towards zero.
CAUTION = 2.0
#: A passage is significant if clean text has fewer than this many by chance.
SIGNIFICANT = 0.05


def _tokens(word: str) -> list[str]:
    return [word, *(f"{word[:k]}-" for k in BEGINNINGS if len(word) > k)]


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, extreme-value parameters and the logistic curve."""

    weights: dict[str, float] = field(hash=False)
    scale: float
    rate: float
    slope: float
    offset: float

    def evidence(self, score: float, n_words: int) -> float:
        """Minus the log of how many such passages clean text would have."""
        return self.scale * score - math.log(self.rate * max(n_words, 1))

    @staticmethod
    def combined(evidence: list[float]) -> float:
        """The sum over significant passages, else the strongest one's own."""
        strong = [e for e in evidence if e > -math.log(SIGNIFICANT)]
        return sum(strong) if strong else max([0.0, *evidence])

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def word_weights(weights: dict[str, float]) -> Callable[[str], float]:
    """Weight of a word in any case: its strongest token's, 0 if none is known."""

    @lru_cache(maxsize=100_000)
    def weight(word: str) -> float:
        return max((weights.get(t, 0.0) for t in _tokens(word.lower())), key=abs)

    return weight


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first word, end, score)``, in linear time.

    ``scores`` holds one weight per word, 0 for neutral words, which cost
    ``NEUTRAL``.  Segments start and end at words of positive weight, so only
    those are visited; the words between count through the running sum.  Each
    segment remembers the last earlier one that started from a lower sum, so the
    search for a partner to merge with skips all between.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, lower one
    total, at = 0.0, 0
    for i, score in [(i, s) for i, s in enumerate(scores) if s]:
        before = total - NEUTRAL * (i - at)
        total, at = before + score - NEUTRAL, i + 1
        if total <= before:
            continue
        first, low, j = i, before, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((first, at, low, total, j))
                break
            first, _, low, _, lower = found[j]
            del found[j:]
            j = lower
    return [(first, end, after - before) for first, end, before, after, _ in found]


def _passages(text: str, model: ToxicityModel, weight: Callable[[str], float]) -> tuple[float, list[dict]]:
    scores = list(map(weight, _WORD.findall(text)))
    scored = [(a, b, s, model.evidence(s, len(scores))) for a, b, s in segments(scores)]
    places = [m.span() for m in _WORD.finditer(text)] if scored else []
    rows = [
        {"start": places[a][0], "end": places[b - 1][1], "evidence": e}
        for a, b, _, e in scored
        if e > -math.log(SIGNIFICANT)
    ]
    return model.combined([e for _, _, _, e in scored]), rows


@lru_cache(maxsize=2)
def _shared_weights(model: ToxicityModel) -> Callable[[str], float]:
    """One memo of word weights per model and worker process."""
    return word_weights(model.weights)


_RESULT = "struct<score: double, passages: array<struct<start: int, end: int, evidence: double>>>"
_PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Column with a text's ``score`` (0 to 1) and its significant ``passages``.

    Passages give code point offsets (end exclusive) and evidence.  Null and
    empty texts have no passages and the score of a text without evidence.
    """

    @F.arrow_udf(_RESULT)
    def score(texts: pa.Array) -> pa.Array:
        weight = _shared_weights(model)
        found = [_passages(t.as_py() or "", model, weight) for t in texts]
        chance = model.probability(np.array([e for e, _ in found], float))
        parts = [pa.array(chance, pa.float64()), pa.array([p for _, p in found], _PASSAGES)]
        return pa.StructArray.from_arrays(parts, ["score", "passages"])

    return score(text)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(batch.column(0), batch.column(1)):
            for word, n in Counter(_WORD.findall(text.as_py().lower())).items():
                for token in _tokens(word):
                    counts[label.as_py()][token] += n
        for label, own in enumerate(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.keys(), pa.string()), pa.array([label] * len(own), pa.int32()), pa.array(own.values(), pa.int64())],
                ["token", "label", "n"],
            )


def _fit_tail(tops: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """Extreme-value scale and rate from the best sums of clean texts.

    Sums above the median of the positive ones are exponential in the tail;
    the share of texts that reach it, at their mean length, gives the rate.
    """
    positive = tops[tops > 0]
    start = float(np.median(positive)) if len(positive) else 1.0
    beyond = positive[positive > start] - start
    scale = (len(beyond) + 1) / (beyond.sum() + 1)
    share = (len(beyond) + 0.5) / (len(tops) + 1)
    length = max(float(n_words.mean()) if len(n_words) else 1.0, 1.0)
    return scale, -math.log(1 - share) / length * math.exp(scale * start)


def fit_toxicity(labelled: DataFrame, max_terms: int = 20_000) -> ToxicityModel:
    """Fit a model on ``labelled(text, label)``, a bounded table of 0/1 labels.

    ``max_terms`` bounds the model that every task loads: the tokens with the
    largest weights are kept.  Rows with a null text or label are left out.
    Without rows of both labels nothing tells toxic texts from clean ones, and
    every text scores near 0.
    """
    rows = materialize(labelled.filter("text is not null and label in (0, 1)").select("text", F.col("label").cast("int").alias("label")))
    counted = rows.mapInArrow(_count_words, "token string, label int, n long")
    table = materialize(
        counted.groupBy("token").agg(
            F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
            F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
        )
    )
    toxic, clean = table.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    prior = PRIOR * (F.col("toxic") + F.col("clean")) / F.lit(max(toxic + clean, 1))
    log_odds = F.log((F.col("toxic") + prior) / (toxic + PRIOR - F.col("toxic") - prior)) - F.log(
        (F.col("clean") + prior) / (clean + PRIOR - F.col("clean") - prior)
    )
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    weight = F.signum(log_odds) * F.greatest(F.abs(log_odds) - CAUTION * error, F.lit(0.0))
    terms = (
        table.select("token", weight.alias("weight"))
        .filter("weight <> 0 and not isnan(weight)")
        .orderBy(F.abs("weight").desc(), "token")
        .limit(max_terms)
        .toPandas()
    )
    weights = dict(zip(terms["token"], terms["weight"].tolist()))

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = word_weights(weights)
        for batch in batches:
            scores = [list(map(weight, _WORD.findall(t.as_py()))) for t in batch.column(0)]
            sums = pa.array([[s for _, _, s in segments(x)] for x in scores], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([sums, pa.array(map(len, scores), pa.int64()), batch.column(1)], ["sums", "n", "label"])

    seen = rows.mapInArrow(sums_of, "sums array<double>, n long, label int").toPandas()
    tops, sizes = np.array([max([0.0, *sums]) for sums in seen["sums"]]), seen["n"].to_numpy()
    calm = (seen["label"] == 0).to_numpy()
    model = ToxicityModel(weights, *_fit_tail(tops[calm], sizes[calm]), 0.0, -30.0)
    if calm.all() or not calm.any():
        return model
    evidence = np.array([model.combined([model.evidence(s, n) for s in sums]) for sums, n in zip(seen["sums"], sizes)], float)
    slope, offset = fit_logistic(evidence, seen["label"].to_numpy(float))
    return replace(model, slope=slope, offset=offset)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 20_000) -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents.

    Rows are taken in the order of a hash of their id, so reruns agree.  The
    chosen ids are few enough, by the same bound, to be sent to every task.
    """
    chosen = (
        labels.filter(labels["doc_id"].isNotNull() & labels[label].isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
