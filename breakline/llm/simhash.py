"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds the majority vote of its shingles'
hashes, so similar texts differ in few bits.  To find every pair within the
radius, the bit positions are dealt to the nonzero vectors of a small binary
space; each nonzero vector ``v`` gives one mask, which keeps the positions
whose vector has an odd product with ``v``.  Any ``radius`` positions span too
little of the space to touch every mask, so each pair within the radius agrees
under at least one mask: no link is missed.

Equal fingerprints are one node, so copies cost nothing.  A bucket with many
different fingerprints is divided again by covering masks over the bits that
it leaves open, after which its size is bounded by the bits still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakline.llm.columns import id_and_text, type_of
from breakline.llm.components import connected_components
from breakline.session import materialize

BITS = 64
HASH_SEED = 42
#: Buckets up to this many fingerprints are compared as they are.
BUCKET = 2048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half the shingles set it.

    A-Z count as lower case.  A text shorter than a shingle is one shingle; a
    text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), ends[-count:].tolist())),
        np.uint64,
        count,
    )
    votes = np.zeros(BITS, np.int64)
    for at in range(0, count, 255):  # a byte holds the votes of 255 shingles
        part = hashes[at : at + 255].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.add.reduce(np.unpackbits(part, axis=1, bitorder="little"), axis=0, dtype=np.uint8)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(doc_id, fingerprint long)`` per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = id_and_text(docs, id_col, text_col, as_bytes=True)
    return rows.mapInArrow(run, f"doc_id {type_of(rows, 'doc_id')}, fingerprint long")


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks of which one misses any ``radius`` of the bit positions."""
    vectors = 2 ** (radius + 1)
    dealt = [(p, 1 + i % (vectors - 1)) for i, p in enumerate(positions)]
    return [sum(1 << p for p, own in dealt if (own & v).bit_count() % 2) for v in range(1, vectors)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masked(bits: Column, masks: list[int]) -> Column:
    """One (table, kept bits) per mask."""
    return F.array(
        *(F.struct(F.lit(i).alias("table"), bits.bitwiseAND(F.lit(_signed(m))).alias("kept")) for i, m in enumerate(masks))
    )


def _stars(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint of a bucket to the smallest one it reaches there."""
    for batch in batches:
        nodes, roots = [], []
        for bucket in batch.column(0):
            left = np.unique(bucket.values.to_numpy())
            while len(left):
                root, frontier, left = left[0], [left[0]], left[1:]
                while frontier and len(left):
                    near = np.bitwise_count((left ^ frontier.pop()).view(np.uint64)) <= radius
                    if near.any():
                        found, left = left[near], left[~near]
                        frontier.extend(found)
                        nodes.append(found)
                        roots.append(np.full(len(found), root))
        arrays = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (nodes, roots)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in arrays], ["a", "b"])


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints.  Every pair within the radius is
    joined by a path of links, each between fingerprints of one component.
    """
    masks = covering_masks(list(range(BITS)), radius)
    keyed = materialize(
        prints.select("fingerprint", F.explode(_masked(F.col("fingerprint"), masks)).alias("m")).select(
            "fingerprint", "m.table", "m.kept"
        )
    )
    sizes = materialize(keyed.groupBy("table", "kept").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"))
    shared = keyed.join(sizes, ["table", "kept"])
    open_bits = [[p for p in range(BITS) if not m >> p & 1] for m in masks]
    again = F.lit(None)
    for i, positions in enumerate(open_bits):
        again = F.when(F.col("table") == i, _masked(F.col("fingerprint"), covering_masks(positions, radius))).otherwise(again)
    whole = F.array(F.struct(F.lit(-1).alias("table"), F.lit(0).cast("long").alias("kept")))
    split = F.when(F.col("size") > BUCKET, again).otherwise(whole)
    buckets = (
        shared.select("table", "kept", "fingerprint", F.explode(split).alias("m"))
        .groupBy("table", "kept", "m")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )
    return buckets.mapInArrow(lambda batches: _stars(batches, radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by ``radius`` or fewer bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the document's group, for every row of ``docs``.  Null
    and empty texts share fingerprint 0 and are linked like any other; rows
    with a null id keep it and never name a group unless all its ids are null.
    Repeated rows each get their own equal result.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = materialize(connected_components(near_links(nodes.select("fingerprint"), radius)))
    grouped = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = materialize(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")))
    ids = materialize(grouped.join(smallest, "component").select("fingerprint", "component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(ids, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
