"""Removal of byte strings that occur more than once, with suffix arrays.

A byte goes if a string of ``length`` bytes that covers it also starts
anywhere else in the corpus.  Sorting every suffix of the corpus would find
these strings, but most of them occur once.  So each string is first assigned
to its smallest inner hash (a minimizer): equal strings share it, and strings
with a minimizer of their own are settled.  Neighbouring strings with one
minimizer form a context.  Equal contexts are settled by counting them.

What is left are different contexts that share a minimizer.  They are spread
over shards by it, and each shard is sorted: suffix array by Larsson-Sadakane
refinement, common prefixes by Kasai's method.  A minimizer with many contexts
is dealt to several shards; each shard then lists the strings that it holds
once, and sorted lists of different shards are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.llm.columns import id_and_text
from breakline.session import materialize

LENGTH = 200
#: Bytes that the inner hashes cover.
GRAM = 64
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = 0xD6E8FEB86659FD93


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    factors = np.ones((2, size + 1), np.uint64)
    factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    up, down = np.cumprod(factors, axis=1)
    return up, down


class Hashes:
    """Hashes of any substring of a text, from running sums."""

    def __init__(self, text: bytes) -> None:
        up, self.down = _powers(1 << max(17, len(text).bit_length()))
        values = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(text)])))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(_MIX)
        return found ^ found >> np.uint64(29)


def contexts(text: bytes, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """Rows ``(minimizer, context hash, first, end)`` that cover all strings.

    Bytes ``first`` to ``end`` hold the strings that start next to each other
    and have their minimizer at the same place, the leftmost on a tie.
    """
    if len(text) < length:
        return np.empty((0, 4), np.int64)
    hashes = Hashes(text)
    places = np.arange(len(text) - gram + 1)
    grams = hashes.of(places, places + gram)
    low = np.uint64((1 << len(text).bit_length()) - 1)  # these bits hold the place
    lowest, reach = grams & ~low | places.astype(np.uint64), 1
    wide = length - gram + 1
    while 2 * reach <= wide:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if wide > reach:
        lowest = np.minimum(lowest[: reach - wide], lowest[wide - reach :])
    first = np.concatenate(([0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1))
    end = np.append(first[1:], len(lowest)) + length - 1
    own = grams[(lowest[first] & low).astype(np.int64)]
    return np.stack([own.view(np.int64), hashes.of(first, end).view(np.int64), first, end], axis=1)


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and ranks, by Larsson-Sadakane refinement.

    Suffixes start out sorted by seven bytes.  Each round sorts the groups that
    are still tied by the rank of the suffix behind the compared part, which
    doubles the part; settled suffixes are never touched again.
    """
    size = len(text)
    key = np.zeros(size, np.uint64)
    for i in range(7):  # nine bits a byte, as the end of the text differs from byte 0
        key <<= np.uint64(9)
        key[: max(0, size - i)] |= text[i:].astype(np.uint64) + np.uint64(1)
    order = np.argsort(key, kind="stable")
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1  # the end of the text comes before everything
    reach, places = 7, np.arange(size)
    sorted_key = key[order]
    while len(places):
        fresh = np.append(True, sorted_key[1:] != sorted_key[:-1])
        heads = places[np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))]
        rank[order[places]] = heads
        tied = ~(fresh & np.append(fresh[1:], True))
        places, heads = places[tied], heads[tied]
        behind = rank[np.minimum(order[places] + reach, size)] + 1
        joint = heads * (size + 1) + behind
        turn = np.argsort(joint, kind="stable")
        order[places] = order[places][turn]
        sorted_key = joint[turn]
        reach *= 2
    return order, rank[:size]


def common_prefixes(text: bytes, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it, by Kasai's method."""
    shared, size = [0] * len(text), len(text)
    before = np.append(-1, order)[rank].tolist()
    same = 0
    for i, (place, j) in enumerate(zip(rank.tolist(), before)):
        if j < 0:
            same = 0
            continue
        most = size - max(i, j)
        while same < most and text[i + same] == text[j + same]:
            same += 1
        shared[place] = same
        same = same - 1 if same else 0
    return np.array(shared)


def repeated_strings(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``length`` bytes in the parts: ``(place, repeated, first)``.

    ``place`` counts bytes over all parts; ``first`` marks one place for each
    different string.
    """
    text = b"".join(parts)
    order, rank = suffix_array(np.frombuffer(text, np.uint8))
    kind = np.cumsum(common_prefixes(text, order, rank) < length)
    inside = np.zeros(len(text), bool)
    at = 0
    for part in parts:
        inside[at : at + len(part) - length + 1] = True
        at += len(part)
    kept = inside[order]
    order, kind = order[kept], kind[kept]
    first = np.append(True, kind[1:] != kind[:-1])
    return order, ~(first & np.append(first[1:], True)), first


#: Contexts of one minimizer that a shard sorts; more are dealt to several.
SHARD_CONTEXTS = 1000
#: Bytes of contexts that a shard holds on average.
SHARD_BYTES = 1_000_000
#: A list of runs (``range`` null), or of strings whose hashes fall in a range.
_FOUND = "range long, key array<long>, first array<long>, hash array<long>, end array<long>"


def _sort_shard(table: pa.Table, length: int, ranges: int) -> pa.Table:
    """Repeated runs of one shard, and the strings that other shards may have."""
    parts = table.column("part").to_pylist()
    sizes = np.array([len(p) for p in parts])
    begins = np.cumsum(sizes) - sizes
    place, repeated, first = repeated_strings(parts, length)
    own = np.searchsorted(begins, place, side="right") - 1
    keys, offsets, split = (table.column(c).to_numpy() for c in ("key", "first", "split"))
    start = place - begins[own] + offsets[own]
    rows = np.flatnonzero(repeated)
    rows = rows[np.argsort(place[rows])]
    new = np.append(True, (np.diff(place[rows]) > 1) | (np.diff(own[rows]) > 0))[: len(rows)]
    last = np.append(new[1:], True)[: len(rows)]
    runs = [None, keys[own[rows[new]]], start[rows[new]], [], start[rows[last]] + length]
    asked = np.flatnonzero(first & split[own])
    if not len(asked):
        return _lists([runs])
    hashes = Hashes(b"".join(parts)).of(place[asked], place[asked] + length)
    turn = np.argsort(hashes)
    hashes, asked = hashes[turn], asked[turn]
    width = min(2**64 // ranges + 1, 2**64 - 1)  # of a range of hashes; a single range would need one number more
    borders = np.flatnonzero(np.diff(hashes // np.uint64(width))) + 1
    pieces = zip(*(np.split(x, borders) for x in (keys[own[asked]], start[asked], hashes)))
    found = [[int(h[0]) // width, k, f, h.view(np.int64), f + length] for k, f, h in pieces]
    return _lists([runs, *found])


def _lists(rows: list[list]) -> pa.Table:
    names, kinds = ("range", "key", "first", "hash", "end"), (pa.int64(), *[pa.list_(pa.int64())] * 4)
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*rows), kinds)})


def _merge_lists(table: pa.Table) -> pa.Table:
    """Strings that the lists of two or more shards hold, by binary search."""
    key, first, hashes, end = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("key", "first", "hash", "end"))
    merged = np.sort(hashes)
    twice = np.searchsorted(merged, hashes, side="right") - np.searchsorted(merged, hashes, side="left") > 1
    return _lists([[None, key[twice], first[twice], [], end[twice]]])


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, wanted in zip(*(batch.column(i) for i in range(3))):
            text, key = text.as_py(), key.as_py()
            rows += [(x["shard"], x["split"], key, x["first"], text[x["first"] : x["end"]]) for x in wanted.as_py()]
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["shard", "split", "key", "first", "part"])


def repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs ``(key, first, end)`` of ``texts(key, text)`` to remove; they may overlap."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                rows = contexts(text.as_py(), length)
                arrays = [rows[:, 0], rows[:, 1], np.full(len(rows), key.as_py()), rows[:, 2] << 32 | rows[:, 3]]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in arrays], ["minimizer", "context", "key", "place"])

    every = texts.filter(F.length("text") >= length).mapInArrow(find, "minimizer long, context long, key long, place long")
    counts = every.groupBy("minimizer").agg(
        F.count(F.lit(1)).alias("n"), (F.min("context") == F.max("context")).alias("alike")
    )
    shared = materialize(counts.filter("n > 1").select("minimizer", "alike"))
    met = materialize(every.join(shared, "minimizer"))
    counted = met.filter("not alike").groupBy("minimizer", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.col("key")).alias("key"), F.min_by("place", "key").alias("place")
    )
    single = materialize(counted)
    members = single.groupBy("minimizer").agg(F.count(F.lit(1)).alias("members"))
    crowd = materialize(members.filter(F.col("members") > SHARD_CONTEXTS))
    total = single.agg(F.coalesce(F.sum(F.expr("(place & 4294967295) - (place >> 32)")), F.lit(0))).first()[0]
    salt = F.coalesce(F.pmod("context", F.ceil(F.col("members") / SHARD_CONTEXTS)), F.lit(0))
    wanted = single.join(crowd, "minimizer", "left").select(
        "key",
        F.struct(
            F.pmod(F.xxhash64("minimizer", salt), F.lit(1 + total // SHARD_BYTES)).alias("shard"),
            F.col("members").isNotNull().alias("split"),
            F.expr("cast(place >> 32 as int)").alias("first"),
            F.expr("cast(place & 4294967295 as int)").alias("end"),
        ).alias("wanted"),
    )
    cut = texts.join(wanted.groupBy("key").agg(F.collect_list("wanted").alias("wanted")), "key").mapInArrow(
        _cut_contexts, "shard long, split boolean, key long, first int, part binary"
    )
    ranges = 1 + total // SHARD_BYTES
    found = materialize(cut.groupBy("shard").applyInArrow(lambda t: _sort_shard(t, length, ranges), _FOUND))
    merged = found.filter("range is not null").groupBy("range").applyInArrow(_merge_lists, _FOUND)
    sorted_out = found.filter("range is null").unionByName(merged)
    runs = sorted_out.select(F.inline(F.arrays_zip("key", "first", "end")))
    equal = single.filter("n > 1").select("minimizer", "context")
    alike = met.filter("alike").select("key", "place").unionByName(
        met.filter("not alike").join(equal, ["minimizer", "context"]).select("key", "place")
    )
    settled = alike.selectExpr("key", "cast(place >> 32 as int) first", "cast(place & 4294967295 as int) end")
    return settled.unionByName(runs.selectExpr("key", "cast(first as int) first", "cast(end as int) end"))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes of strings that occur again anywhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the bytes left, for every row.  All copies go,
    also within one text; matches never cross texts, and strings are judged on
    the input.  Null texts count as empty.  Texts shorter than ``length`` stay.
    Repeated rows are copies of each other.  Other columns are ignored.
    """
    rows = id_and_text(docs, id_col, text_col, as_bytes=True)
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    runs = repeated_runs(rows.select("key", "text"), length)
    listed = runs.groupBy("key").agg(F.collect_set(F.struct("first", "end")).alias("runs"))
    left = rows.join(listed, "key", "left")

    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def remove(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, found):
            text, parts, at, removed, spans = text.as_py(), [], 0, 0, 0
            end = -1
            for first, last in sorted((r["first"], r["end"]) for r in own.as_py() or []):
                if first > end:
                    parts.append(text[at:first])
                    spans, end = spans + 1, first
                removed += max(0, last - end)
                end = at = max(end, last)
            out.append({"n_removed": removed, "n_spans": spans, "kept": b"".join([*parts, text[at:]])})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    done = left.select("doc_id", F.length("text").cast("long").alias("n_bytes"), remove("text", "runs").alias("found"))
    return done.select("doc_id", "n_bytes", "found.*")
