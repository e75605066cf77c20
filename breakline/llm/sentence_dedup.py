"""Removal of passages that repeat across documents, by sliding sentence spans.

Every run of several consecutive sentences, and every longer run of words, is
hashed, and the hashes meet in one grouping over all documents.  The first
document that has a run keeps it; everywhere else the words that the run covers
are removed.  Runs overlap, so a long passage goes whole, whatever surrounds it.

Long sentences are cut into pieces before the word with the smallest hash of
every ``WINDOW`` neighbours.  The cuts follow from the words around them alone,
so a passage is cut alike wherever it stands, also in the middle of a sentence:
any ``LONG + 2 * WINDOW`` words that two texts share hold a whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.llm.columns import id_and_text, type_of
from breakline.session import materialize

#: A run has at least this many sentences and this many words.
SENTENCES, WORDS = 3, 12
#: So many words are a run, whatever their sentences.
LONG = 24
#: Of so many neighbouring words at least one begins a piece.
WINDOW = 12


def pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' hashes, and which words begin a sentence and a piece.

    Sentences end at ``.``, ``!`` or ``?`` before white space, and at line
    ends.  Each begins a piece.
    """
    words: list[bytes] = []
    first = []
    for line in text.split(b"\n"):
        first.append(len(words))
        words += line.split()
    first += [i for i, word in enumerate(words, 1) if word[-1] in b".!?"]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    opens = np.zeros(len(words) + 1, bool)
    opens[first] = True
    opens = opens[:-1]
    begins = opens.copy()
    if len(words) >= WINDOW:
        order = np.where(opens, np.uint64(0), hashes | np.uint64(1))
        least = np.lib.stride_tricks.sliding_window_view(order, WINDOW).argmin(axis=1)
        begins[least + np.arange(len(least))] = True
    return hashes, np.flatnonzero(opens), np.flatnonzero(begins)


def runs(hashes: np.ndarray, sentences: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, int]]:
    """``(hash, first word, end)`` of the shortest runs from each sentence and piece."""
    ends = np.append(sentences, len(hashes))
    last = np.maximum(np.arange(len(sentences)) + SENTENCES, np.searchsorted(ends, sentences + WORDS))
    whole = last < len(ends)
    found = set(zip(sentences[whole].tolist(), ends[last[whole]].tolist()))
    ends = np.append(begins, len(hashes))
    last = np.searchsorted(ends, begins + LONG)
    long = last < len(ends)
    found.update(zip(begins[long].tolist(), ends[last[long]].tolist()))
    data = hashes.tobytes()
    return [(xxhash.xxh3_64_intdigest(data[8 * a : 8 * b]) - 2**63, a, b) for a, b in sorted(found)]


def without(text: bytes, gone: set[int]) -> tuple[int, int, bytes]:
    """Pieces in a text, pieces removed, and what is left.

    Removed are the runs in ``gone``, and those that the text has had before.
    """
    hashes, sentences, begins = pieces(text)
    covered, seen = np.zeros(len(hashes), bool), set()
    for run, first, end in runs(hashes, sentences, begins):
        if run in gone or run in seen:
            covered[first:end] = True
        seen.add(run)
    removed = covered[begins]
    if not removed.any():
        return len(begins), 0, text
    codes = np.frombuffer(text, np.uint8)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))[begins].tolist()
    places = [0, *starts[1:], len(text)]
    left = b"".join(text[places[i] : places[i + 1]] for i in np.flatnonzero(~removed).tolist())
    return len(begins), int(removed.sum()), left


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that an earlier one has.

    Returns ``doc_id``, ``n_sentences``, ``n_removed`` (both count the pieces of
    long sentences) and ``text``, what is left, for every row.  The document
    with the smallest id keeps a passage, at its first place.  Rows with equal
    ids count as one document; rows with null ids come last, and those of equal
    text count as one.  Null texts count as empty, and texts shorter than a run
    are left alone.  Other columns are ignored.
    """
    # Rows without an id are told apart by their text.
    rows = id_and_text(docs, id_col, text_col).withColumn("nameless", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
    key = type_of(rows, "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({run for run, _, _ in runs(*pieces(t.as_py()))}) for t in batch.column(1).cast(pa.binary())]
            columns = [batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "nameless", "runs"])

    listed = rows.mapInArrow(hashed, f"doc_id {key}, nameless long, runs array<long>")
    placed = materialize(listed.filter("size(runs) > 0"))
    each = placed.select("doc_id", "nameless", F.explode("runs").alias("run"))
    shared = each.groupBy("run").agg(F.min("doc_id").alias("keeper"), F.min("nameless").alias("first_text"), F.count(F.lit(1)).alias("n"))
    owner = each.join(materialize(shared.filter("n > 1").select("run", "keeper", "first_text")), "run")
    keeps = F.when(F.col("keeper").isNull(), F.col("nameless") == F.col("first_text")).otherwise(F.col("doc_id").eqNullSafe(F.col("keeper")))
    later = owner.filter(~keeps).groupBy("doc_id", "nameless").agg(F.collect_set("run").alias("gone"))
    same = rows["doc_id"].eqNullSafe(later["doc_id"]) & rows["nameless"].eqNullSafe(later["nameless"])
    left = rows.join(later, same, "left")

    @F.arrow_udf("struct<n_sentences: int, n_removed: int, text: string>")
    def remove(texts: pa.Array, gone: pa.Array) -> pa.Array:
        found = [without(text.as_py(), set(own.as_py() or ())) for text, own in zip(texts.cast(pa.binary()), gone)]
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.binary()))]
        return pa.StructArray.from_arrays([*columns[:2], columns[2].cast(pa.string())], ["n_sentences", "n_removed", "text"])

    return left.select(rows["doc_id"], remove(rows["text"], later["gone"]).alias("kept")).select("doc_id", "kept.*")
