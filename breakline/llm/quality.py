"""Text quality rules applied as a short-circuit cascade.

Each rule is a column expression that is true for texts to reject.  A small
sample tells how long each rule takes and how many texts it rejects; the rules
then run in the order of rejections per second, and a text that one rule
rejects never reaches the next.  The order changes the cost, never the
verdict.  Everything is built-in column functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakline.llm.columns import SPACE, WORD
from breakline.session import materialize

REPEAT_WORDS = 8
SYMBOLS = "#*$%&|<>"


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text; none for null and empty texts."""
    split = F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+")
    return F.filter(split, lambda w: w != "")


def repeated_words(words: Column, width: int = REPEAT_WORDS) -> Column:
    """Words inside ``width``-word windows that occur twice or more.

    Windows are compared by a 64-bit hash built from pairs of shorter ones.
    ``width`` is a power of two.  Texts without a repeat, the usual case, stop
    after the distinct count.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    span = 1
    while span < width:
        hashes = let(hashes, _doubled(span))
        span *= 2
    repeats = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(_repeated_starts(h), _covered(width))).otherwise(0)
    return F.when(F.size(words) > width, let(hashes, repeats)).otherwise(0).cast("long")


def _doubled(span: int):
    """Hashes of windows twice as long, from two neighbours ``span`` apart."""
    return lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - span, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + span))
    )


def _repeated_starts(hashes: Column) -> Column:
    """Start positions, ascending, of windows that occur twice or more."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    alike = lambda p, x, j: F.coalesce(F.get(p, j)["h"] == x["h"], F.lit(False))
    doubled = lambda p: F.filter(p, lambda x, j: alike(p, x, j - 1) | alike(p, x, j + 1))
    return F.array_sort(F.transform(let(placed, doubled), lambda x: x["i"]))


def _covered(width: int):
    """Number of words in the union of windows that start at given positions."""
    return lambda starts: F.aggregate(
        F.transform(starts, lambda s, j: F.least(F.coalesce(F.get(starts, j + 1) - s, F.lit(width)), F.lit(width))),
        F.lit(0),
        lambda total, x: total + x,
    )


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, by name.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in 8-word windows found twice or more;
    ``n_echoes``, words equal to the word before; ``n_shouts``, double
    exclamation marks.  ``text`` must not be null.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    echoes = F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
        "n_echoes": F.size(echoes).cast("long"),
        "n_shouts": F.floor((F.length(text) - F.length(F.replace(text, F.lit("!!"), F.lit("")))) / 2),
    }


#: Rules over the measures: true for a text to reject.
RULES: dict[str, Callable[[Mapping[str, Column]], Column]] = {
    "too_short": lambda m: m["n_words"] < 20,
    "repetitive": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "shouting": lambda m: 10 * m["n_shouts"] > m["n_words"],
    "echoing": lambda m: 4 * m["n_echoes"] > m["n_words"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "repeated_lines": lambda m: 20 * m["n_dup_lines"] > m["n_words"],
}


def with_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, words)`` of every row; a null text counts as empty."""
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(docs[id_col].alias("doc_id"), text.alias("text"), words_of(text).alias("words"))


def rule_order(sample: DataFrame) -> list[str]:
    """Rule names by rejections per second on ``sample(text, words)``, best first.

    The time that a job takes without any rule is taken off.
    """
    rows = materialize(sample)
    found = measures(F.col("text"), F.col("words"))

    def timed(rejects: Column) -> tuple[int, float]:
        begun = time.perf_counter()
        return rows.filter(rejects).count(), time.perf_counter() - begun

    timed(F.length("text") < 0)
    idle = timed(F.length("text") < 1)[1]
    gain = {}
    for name, rule in RULES.items():
        rejected, seconds = timed(rule(found))
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(RULES, key=gain.get, reverse=True)


def rejected_by(found: Mapping[str, Column], order: Sequence[str]) -> Column:
    """The first rule in ``order`` that rejects a text; null if none does.

    ``found`` holds either the measures of a text, which are then computed only
    as far as the cascade gets, or columns that hold them already.
    """
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(RULES[name](found), F.lit(name)).otherwise(verdict)
    return verdict
