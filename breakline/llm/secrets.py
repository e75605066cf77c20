"""Secret scans: rules plus a character convolutional network.

Rules find assignments to secret-like names, cloud access keys and long hex
strings.  The network then reads every other token that could be a secret
(long, and mixing letters with digits), together with the characters around
it, and adds those it finds likely.  It is written in numpy: character
embeddings, one convolution, the maximum over the window, and a logistic
output.  It is fitted on labelled findings; the threshold is set on findings
kept aside, so that at least the asked share of true secrets is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakline.llm.logistic import fit_logistic
from breakline.llm.spans import SPAN_TYPE, Cover, Span, ordered, to_arrow

KINDS = ("assign", "access", "hex", "likely")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens that the network reads: long, with at least one letter and one digit.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: Characters before and after a token's start that the network reads.
BEFORE, AFTER = 24, 40


def rule_spans(text: str) -> list[Span]:
    """Spans that the rules find, leftmost and non-overlapping within a kind."""
    spans: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return ordered(spans, KINDS)


def candidates(text: str) -> list[tuple[int, int]]:
    """Every token that could be a secret."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def window(text: str, start: int) -> np.ndarray:
    """Character codes around a token's start; 0 is padding, 127 non-ASCII."""
    part = text[max(0, start - BEFORE) : start + AFTER].encode("latin-1", "replace")
    codes = np.minimum(np.frombuffer(part, np.uint8), 127)
    out = np.zeros(BEFORE + AFTER, np.uint8)
    at = max(0, BEFORE - start)
    out[at : at + len(codes)] = codes
    return out


@dataclass(frozen=True)
class SecretModel:
    """Network parameters and the probability from which a token is reported."""

    embedding: np.ndarray  # (128, e)
    filters: np.ndarray  # (width * e, f)
    bias: np.ndarray  # (f,)
    output: np.ndarray  # (f + 1,)
    threshold: float

    def probability(self, windows: np.ndarray) -> np.ndarray:
        return _forward(windows, self.embedding, self.filters, self.bias, self.output)[0]


WIDTH, EMBEDDING, FILTERS = 5, 8, 32


def _forward(windows, embedding, filters, bias, output):
    inputs = embedding[windows]
    slid = np.lib.stride_tricks.sliding_window_view(inputs, WIDTH, axis=1)
    slid = slid.transpose(0, 1, 3, 2).reshape(len(windows), windows.shape[1] - WIDTH + 1, -1)
    active = np.maximum(slid @ filters + bias, 0)
    best = active.argmax(axis=1)
    pooled = np.take_along_axis(active, best[:, None], axis=1)[:, 0]
    chance = 1 / (1 + np.exp(-np.clip(pooled @ output[:-1] + output[-1], -30, 30)))
    return chance, pooled, best, slid


def fit_secret_model(
    windows: np.ndarray, labels: np.ndarray, recall: float = 0.98, epochs: int = 12, seed: int = 7
) -> SecretModel | None:
    """Fit the network on labelled findings, one window of characters each.

    About a fifth of the findings is kept aside, together with all others of the
    same text from the token's start.  On them the output is calibrated, so that
    it is a probability, and the threshold is set: the highest at which
    ``recall`` of the true secrets there are found.
    Needs ten findings of each label; with fewer there is no model.
    """
    labels = labels.astype(float)
    if min(labels.sum(), len(labels) - labels.sum()) < 10:
        return None
    rng = np.random.default_rng(seed)
    _, token = np.unique(windows[:, BEFORE:], axis=0, return_inverse=True)
    kept_aside = (rng.permutation(token.max() + 1) % 5 == 0)[token.reshape(-1)]
    aside, used = np.flatnonzero(kept_aside), rng.permutation(np.flatnonzero(~kept_aside))
    parts = [
        rng.normal(0, 0.3, (128, EMBEDDING)),
        rng.normal(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)),
        np.zeros(FILTERS),
        np.zeros(FILTERS + 1),
    ]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(epochs):
        for at in range(0, len(used), 64):
            rows = rng.permutation(used)[:64] if at else used[:64]
            step += 1
            for i, slope in enumerate(_slopes(windows[rows], labels[rows], parts)):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                parts[i] = parts[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    _calibrate(windows[aside], labels[aside], parts)
    true = aside[labels[aside] == 1]
    chance = np.sort(_forward(windows[true], *parts)[0]) if len(true) else np.array([0.5])
    return SecretModel(*parts, threshold=float(chance[int((1 - recall) * len(chance))]))


def _calibrate(windows, labels, parts) -> None:
    """Rescale the output layer so that its chances match the labels' shares."""
    chance = _forward(windows, *parts)[0]
    slope, offset = fit_logistic(np.log(chance / (1 - chance)), labels)
    if slope > 0:
        parts[3] = slope * parts[3] + np.append(np.zeros(FILTERS), offset)


def _slopes(windows, labels, parts):
    """Gradients of the mean log loss with respect to every parameter."""
    embedding, filters, _, output = parts
    chance, pooled, best, slid = _forward(windows, *parts)
    error = (chance - labels) / len(labels)
    to_output = np.append(pooled.T @ error, error.sum())
    active = error[:, None] * output[:-1] * (pooled > 0)
    chosen = np.take_along_axis(slid, best[:, :, None], axis=1)  # (n, f, width * e)
    to_filters = np.einsum("nf,nfk->kf", active, chosen)
    to_inputs = np.einsum("nf,kf->nfk", active, filters).reshape(-1, WIDTH, EMBEDDING)
    places = best.reshape(-1)[:, None] + np.arange(WIDTH)
    codes = np.repeat(windows, best.shape[1], axis=0)[np.arange(len(places))[:, None], places]
    to_embedding = np.zeros_like(embedding)
    np.add.at(to_embedding, codes, to_inputs)
    return to_embedding, to_filters, active.sum(axis=0), to_output


def labelled_findings(texts: DataFrame, max_per_label: int = 4000) -> DataFrame:
    """A bounded table of findings ``(window binary, label)`` taken from texts.

    True secrets are the values that the rules find, once as they stand and
    once with the telling name before them blanked, so that the network also
    learns what the values look like.  The other candidate tokens, and words
    and numbers of everyday text, are the counterexamples.  At most
    ``max_per_label`` of each label are kept, in the order of a hash.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = text.as_py()
                spans = rule_spans(text)
                cover = Cover(spans)
                for kind, start, end in spans:
                    at = end - len(re.search(r"[A-Za-z0-9+/_.=-]+$", text[start:end])[0])
                    seen = window(text, at)
                    bare = seen.copy()
                    bare[:BEFORE] = ord(" ")
                    rows += [(seen, 1), (bare, 1)]
                others = [a for a, b in candidates(text) if not cover.overlaps(a, b)]
                others += [m.start() for m in list(_EVERYDAY.finditer(text))[:: 1 + len(text) // 500]]
                rows += [(window(text, a), 0) for a in others if not cover.overlaps(a, a + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.tobytes() for w, _ in rows], pa.binary()), pa.array([x for _, x in rows], pa.int32())],
                ["window", "label"],
            )

    found = texts.select("text").filter("text is not null").mapInArrow(find, "window binary, label int")
    order = [F.xxhash64("window"), F.col("window")]
    kept = [found.filter(F.col("label") == x).orderBy(*order).limit(max_per_label) for x in (0, 1)]
    return kept[0].unionByName(kept[1])


#: Long words, numbers and addresses: what secrets are not.
_EVERYDAY = re.compile(r"\w{12,}|[0-9][0-9. -]{8,}|\S+@\S+")


def fit_on_findings(findings: DataFrame, recall: float = 0.98) -> SecretModel | None:
    """Fit the network on a bounded table ``(window, label)``."""
    rows = findings.toPandas()
    if rows.empty:
        return None
    windows = np.frombuffer(b"".join(map(bytes, rows["window"])), np.uint8).reshape(len(rows), -1)
    return fit_secret_model(windows, rows["label"].to_numpy(), recall)


def secrets(text: Column, model: SecretModel | None) -> Column:
    """All secrets of a text, as spans ordered by start.

    ``rule`` tells the rules' spans from the network's, which have kind
    ``likely`` and never overlap a rule's.  Null and empty texts have none.
    """

    @F.arrow_udf(SPAN_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        found, asked, windows = [], [], []
        for i, text in enumerate(texts):
            text = text.as_py() or ""
            spans = rule_spans(text)
            found.append([(*s, True) for s in spans])
            if model is not None:
                cover = Cover(spans)
                for start, end in candidates(text):
                    if not cover.overlaps(start, end):
                        asked.append((i, start, end))
                        windows.append(window(text, start))
        for at in range(0, len(asked), 1024):
            chance = model.probability(np.stack(windows[at : at + 1024]))
            for (i, start, end), p in zip(asked[at : at + 1024], chance):
                if p >= model.threshold:
                    found[i].append(("likely", start, end, False))
        return to_arrow([sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))) for spans in found])

    return find(text)
