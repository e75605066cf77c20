"""Best-fit packing of documents into sequences of several permitted lengths.

Documents are spread over shards of bounded size, and each shard is packed on
its own: longest first, into the open sequence that it fills best.  When none
has room, a new sequence is opened at the permitted length that costs least
per word that the documents still left could fill it with.  At the end every sequence is cut down to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.llm.columns import SPACE, WORD, id_and_text, type_of

#: Permitted sequence lengths in words.
LENGTHS = (512, 1024, 2048, 4096)
#: What a sequence costs beside its length, in words.
OVERHEAD = 32
#: Bytes of text that one shard holds on average.
SHARD_BYTES = 1_000_000
_WORD = re.compile(f"{WORD}[{SPACE}]*")


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, overhead: int = OVERHEAD) -> list[tuple[int, list[int]]]:
    """Pack items into sequences: ``(length, item numbers)`` for each.

    No item may exceed the longest length.  Free room is kept as the bits of
    one integer, so the tightest fit is its lowest set bit from the item's
    size upwards.  The sizes left to pack are kept likewise.
    """
    longest = max(lengths)
    left = Counter(sizes)
    waiting = sum(1 << size for size in left if size)
    open_at: list[list[int]] = [[] for _ in range(longest + 1)]
    rooms = 0
    packed: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        left[size] -= 1
        if size and not left[size]:
            waiting &= ~(1 << size)
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_at[room].pop()
            if not open_at[room]:
                rooms &= ~(1 << room)
        else:
            able = [n for n in lengths if n >= size]
            room = min(able, key=lambda n: ((n + overhead) / max(size + _fill(n - size, waiting, left), 1), n))
            chosen = len(packed)
            packed.append([])
        packed[chosen].append(item)
        open_at[room - size].append(chosen)
        rooms |= 1 << (room - size)
    used = [sum(sizes[i] for i in items) for items in packed]
    return [(min(n for n in lengths if n >= words), items) for words, items in zip(used, packed)]


def _fill(room: int, waiting: int, left: Counter) -> int:
    """Words that the waiting items put into ``room``, largest first."""
    filled = 0
    while fitting := waiting & ((2 << room - filled) - 1):
        size = fitting.bit_length() - 1
        filled += size * min(left[size], (room - filled) // size)
        waiting = fitting & ~(1 << size)
    return filled


def cut(text: str, longest: int) -> list[tuple[int, int, str]]:
    """Pieces ``(first word, words, text)`` of at most ``longest`` words."""
    words = len(text.encode("utf-8", "surrogatepass").split())
    if words <= longest:
        return [(0, words, text)]
    starts = [m.start() for m in _WORD.finditer(text)]
    edges = [0, *starts[longest::longest], len(text)]
    return [(i * longest, min(longest, words - i * longest), text[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def pack(docs: DataFrame, lengths: Sequence[int] = LENGTHS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence, with the documents in it.

    ``sequence_id``; ``length``, the permitted length; ``n_words`` used;
    ``pieces``: ``doc_id``, ``first_word``, ``n_words`` and ``text`` of each
    piece.  Texts longer than the longest length are cut between words; every
    piece is in exactly one sequence.  Null and empty texts take no room but
    are listed.  Repeated rows are packed each.  Other columns are ignored.
    """
    rows = id_and_text(docs, id_col, text_col)
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + total // SHARD_BYTES))
    piece = f"struct<doc_id: {type_of(rows, 'doc_id')}, first_word: int, n_words: int, text: string>"

    def fill(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        ids, texts = table.column("doc_id").to_pylist(), table.column("text").to_pylist()
        items = sorted((words, i, first, part) for i, text in enumerate(texts) for first, words, part in cut(text, max(lengths)))
        found = best_fit([words for words, *_ in items], lengths)
        pieces = [
            [{"doc_id": ids[i], "first_word": first, "n_words": words, "text": part} for words, i, first, part in (items[x] for x in own)]
            for _, own in found
        ]
        kind = pa.struct([("doc_id", table.schema.field("doc_id").type), ("first_word", pa.int32()), ("n_words", pa.int32()), ("text", pa.string())])
        return pa.table(
            {
                "sequence_id": pa.array([f"{shard}-{k}" for k in range(len(found))], pa.string()),
                "length": pa.array([n for n, _ in found], pa.int32()),
                "n_words": pa.array([sum(p["n_words"] for p in own) for own in pieces], pa.int32()),
                "pieces": pa.array(pieces, pa.list_(kind)),
            }
        )

    schema = f"sequence_id string, length int, n_words int, pieces array<{piece}>"
    return rows.withColumn("shard", shard).groupBy("shard").applyInArrow(fill, schema)
