"""Personal data: rules, weak supervision and a span classifier.

Rules find mail addresses, IP addresses, payment cards and phone numbers.
Other number groups may be personal too (a phone number without its country
code, a card with a typing error).  Three kinds of labelers vote on every
candidate: its written form, lists of known prefixes and domains, and the
words before it; each may abstain.  Expectation-maximisation estimates how
reliable each labeler is without any true labels, and a logistic classifier is
trained on the resulting probabilities.  It decides on the candidates that no
rule has settled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakline.llm.spans import SPAN_TYPE, Cover, Span, ordered, to_arrow

KINDS = ("email", "ip", "card", "phone", "likely")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z.])\(?[0-9](?:[\x20().-]{0,2}[0-9]){8,18}(?![0-9A-Za-z])")

#: Words that announce personal data, and words that announce other numbers.
CUES = {"phone", "tel", "call", "mobile", "fax", "contact", "card", "visa", "account", "ssn", "whatsapp"}
OTHER_CUES = {"order", "invoice", "isbn", "version", "page", "serial", "ticket", "total", "id", "no", "number"}
#: First digits of payment cards, and country codes written without a plus.
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
COUNTRY_STARTS = ("0033", "0034", "0044", "0049", "001")
_LABELERS = 4


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each ``@``; linear however long the runs of letters are."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def rule_spans(text: str) -> list[Span]:
    """Spans that the rules find, leftmost and non-overlapping within a kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 14 <= len(m[0]) and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return ordered(spans, KINDS)


def votes(text: str, start: int, end: int) -> list[int]:
    """Each labeler's vote on a number group: 1 personal, 0 not, -1 abstains."""
    written = text[start:end]
    digits = _digits(written)
    words = re.findall(r"[a-z]+", text[max(0, start - 30) : start].lower())[-3:]
    grouped = re.search(r"[0-9][ ().-]+[0-9]", written) is not None
    form = 1 if grouped and 9 <= len(digits) <= 12 else 1 if len(digits) in (15, 16) and luhn(digits) else 0
    known = 1 if digits.startswith(COUNTRY_STARTS) or len(digits) == 16 and digits.startswith(CARD_STARTS) else -1
    told = 1 if CUES & set(words) else 0 if OTHER_CUES & set(words) else -1
    spread = 0 if len(set(digits)) <= 3 else -1
    return [form, known, told, spread]


def _features(ballots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Votes, and the number of digits, as inputs of the classifier."""
    cast = [(ballots == v).astype(float) for v in (0, 1)]
    sizes = np.stack([lengths <= 10, (lengths > 10) & (lengths <= 13), lengths >= 14], axis=1).astype(float)
    return np.hstack([*cast, sizes])


def estimate_truth(ballots: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each ballot's candidates are personal, and each labeler's reliability.

    Expectation-maximisation over distinct ``ballots`` (by labelers, -1
    abstains), each cast ``counts`` times.  Both truths are equally likely beforehand.  Reliability is the
    chance that a vote is right, held between 0.55 and 0.99 so that the labels
    keep their meaning.
    """
    right, times = np.full(ballots.shape[1], 0.8), counts[:, None]
    for _ in range(rounds):
        for_true = np.where(ballots == 1, np.log(right), np.where(ballots == 0, np.log(1 - right), 0)).sum(axis=1)
        for_false = np.where(ballots == 0, np.log(right), np.where(ballots == 1, np.log(1 - right), 0)).sum(axis=1)
        chance = 1 / (1 + np.exp(np.clip(for_false - for_true, -30, 30)))
        agreed = np.where(ballots == 1, chance[:, None], np.where(ballots == 0, 1 - chance[:, None], 0))
        right = np.clip(((times * agreed).sum(axis=0) + 4) / ((times * (ballots >= 0)).sum(axis=0) + 5), 0.55, 0.99)
    return chance, right


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights over a candidate's features; the last is the offset."""

    weights: np.ndarray

    def probability(self, ballots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        inputs = _features(ballots, lengths)
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _undecided(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    cover = Cover(spans)
    return [m.span() for m in _NUMBER.finditer(text) if not cover.overlaps(*m.span())]


def fit_span_classifier(texts: DataFrame) -> SpanClassifier | None:
    """Train the classifier on the candidates of a bounded table of texts.

    Equal ballots are counted in Spark and weighed by their counts.  A ballot is
    four votes and a number of digits, so few distinct ones can exist and reach
    the driver.  Without candidates there is no model.
    """

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = text.as_py()
                for start, end in [*_undecided(text, []), *((a, b) for k, a, b in rule_spans(text) if k in ("card", "phone"))]:
                    rows.append([*votes(text, start, end), len(_digits(text[start:end]))])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32()))], ["ballot"])

    ballots = texts.filter("text is not null").select("text").mapInArrow(cast, "ballot array<int>")
    counted = ballots.groupBy("ballot").count().orderBy("ballot").toPandas()
    if counted.empty:
        return None
    table = np.array(counted["ballot"].tolist())
    times = counted["count"].to_numpy(float)
    chance, _ = estimate_truth(table[:, :_LABELERS], times)
    inputs = np.column_stack([_features(table[:, :_LABELERS], table[:, _LABELERS]), np.ones(len(table))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curvature = (inputs * (times * p * (1 - p))[:, None]).T @ inputs + np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curvature, inputs.T @ (times * (chance - p)) - weights), -2, 2)
    return SpanClassifier(weights)


def personal_data(text: Column, model: SpanClassifier | None, threshold: float = 0.5) -> Column:
    """All personal data of a text, as spans ordered by start.

    ``rule`` tells the rules' spans from the classifier's, which have kind
    ``likely`` and never overlap a rule's.  Null and empty texts have none.
    """

    @F.arrow_udf(SPAN_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        found, asked, ballots, lengths = [], [], [], []
        for i, text in enumerate(texts):
            text = text.as_py() or ""
            spans = rule_spans(text)
            found.append([(*s, True) for s in spans])
            if model is not None:
                for start, end in _undecided(text, spans):
                    asked.append((i, start, end))
                    ballots.append(votes(text, start, end))
                    lengths.append(len(_digits(text[start:end])))
        if asked:
            chance = model.probability(np.array(ballots), np.array(lengths))
            for (i, start, end), p in zip(asked, chance):
                if p >= threshold:
                    found[i].append(("likely", start, end, False))
        return to_arrow([sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))) for spans in found])

    return find(text)
