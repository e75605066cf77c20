"""The prefix tree of conversations: which openings they share, and what that saves.

Every distinct sequence of first turns is a node.  Conversations are grouped by
digests of whole blocks of turns first, so copies and long shared openings are
counted block by block.  Turn boundaries are refined only where conversations
part inside a block, and then on one row per distinct block.

A node belongs to its smallest member.  So a conversation owns the last part of
its path, and sums over a subtree are sums over a node's members.  No step
walks the tree level by level, and none holds a whole conversation or a whole
group of members in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakline.session import materialize

#: Turns whose digests are compared as one.
BLOCK_TURNS = 4
#: Width of the id ranges in which members are listed; it bounds each list.
ID_RANGE = 10_000


def in_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows dealt out in order, with the number of their part in ``part``."""
    return materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))


def with_running(rows: DataFrame, group: str, order: Sequence[str], xor: bool = False, **values: Column) -> DataFrame:
    """Add running sums (or exclusive ors) within each group.

    ``rows`` come from :func:`in_order`, by the group first.  Each part is summed
    up by itself; a group that goes on in a later part takes over what the
    earlier ones reached.  At most one group does so per part.
    """
    total = F.bit_xor if xor else F.sum
    so_far = Window.partitionBy("part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part", group).agg(*(total(v).alias(f"{name}_before") for name, v in values.items()))
    reached = parts.withColumns({f"{name}_before": total(f"{name}_before").over(earlier) for name in values})
    reached = reached.filter(F.col(f"{next(iter(values))}_before").isNotNull())
    own = rows.withColumns({name: total(v).over(so_far) for name, v in values.items()})
    joined = own.join(F.broadcast(reached), ["part", group], "left")
    for name in values:
        before = F.coalesce(f"{name}_before", F.lit(0).cast("long"))
        joined = joined.withColumn(name, F.col(name).bitwiseXOR(before) if xor else F.col(name) + before)
    return joined.drop(*(f"{name}_before" for name in values))


def with_positions(turns: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``position``, from 1, in the order of the columns within each group."""
    return with_running(in_order(turns, [group, *order]), group, order, position=F.lit(1).cast("long")).drop("part")


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per node, from the root (depth 0), which all conversations share.

    ``conversations`` lists ids that may have no turns; they end at the root.

    * ``conv_id``, ``depth``: the smallest member and the number of turns
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root
    * ``n_convs``, ``n_children``, ``n_leaves``: members, children, and childless
      nodes in the subtree
    * ``saved_tokens``: characters that need not be read again if each node of
      the subtree is read once for all its members
    * ``ends_sha256``: digest of the ids that end here, ascending, comma-joined

    Turns go by turn number, null first, then by a digest of their content.
    Null roles and texts count as empty.  Turns repeated exactly count each.
    Turns without a conversation id are left out.  Other columns are ignored.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in (role_col, text_col))
    said = turns.filter(turns[id_col].isNotNull()).select(
        turns[id_col].cast("long").alias("conv_id"),
        F.lit(1).alias("said"),
        turns[turn_col].alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, F.lit(1), role).alias("b"),
        F.char_length(text).cast("long").alias("chars"),
    )
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.filter(conversations[id_col].isNotNull()).select(conversations[id_col].cast("long")))
    empty = {"said": F.lit(0), "turn": F.lit(None), "a": F.lit(0), "b": F.lit(0), "chars": F.lit(0)}
    tops = ids.distinct().withColumns(empty)
    order = ["said", "turn", "a", "b"]
    blocks = materialize(_blocks(in_order(said.unionByName(tops), ["conv_id", *order]), order))

    nodes = _per_node(blocks.withColumn("n_convs", F.lit(1).cast("long")), n_convs=F.sum, conv_id=F.min)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, "n_children"))

    owned = nodes.groupBy("conv_id").agg(F.sum("chars").alias("owned"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    last = blocks.groupBy("conv_id").agg(F.max(F.element_at("turns", -1)).alias("last"))
    convs = materialize(
        last.join(owned, "conv_id", "left")
        .fillna(0, ["owned", "n_leaves"])
        .select("conv_id", "owned", "n_leaves", F.expr("last.before + last.chars").alias("all_chars"), "last.node")
    )
    members = blocks.join(convs.drop("node"), "conv_id").withColumn("top", F.struct("conv_id", "all_chars", "owned"))
    sums = _per_node(members, owned=F.sum, n_leaves=F.sum, all_chars=F.sum, top=F.min)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(sums.select("node", "owned", "n_leaves", "all_chars", "top"), "node").join(parents, "parent", "left")
    # Characters of the subtree, read for every member and read once per node.
    for_each, once = "all_chars - n_convs * before", "top.all_chars - before + owned - top.owned"
    return whole.join(_ends(convs), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.expr(f"({for_each}) - ({once})").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def _blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Each conversation's turns in blocks, with the digests at which a block starts and ends.

    A digest stands for all turns up to its own.
    """
    one = F.lit(1).cast("long")
    rows = materialize(with_running(rows, "conv_id", order, position=one, chars_so_far=F.col("chars")))
    own = {"own_p": F.xxhash64("position", "a", "b"), "own_q": F.xxhash64("b", "position", "a")}
    path = with_running(rows.withColumns(own), "conv_id", ["position"], xor=True, p=F.col("own_p"), q=F.col("own_q"))
    turn = F.struct(
        (F.col("position") - 1).alias("depth"),
        F.struct("p", "q").alias("node"),
        F.struct(F.col("p").bitwiseXOR(F.col("own_p")).alias("p"), F.col("q").bitwiseXOR(F.col("own_q")).alias("q")).alias("parent"),
        "chars",
        (F.col("chars_so_far") - F.col("chars")).alias("before"),
    )
    blocks = path.groupBy("conv_id", F.expr(f"(position + {BLOCK_TURNS - 2}) div {BLOCK_TURNS}").alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )
    return blocks.select("conv_id", F.expr("turns[0].parent").alias("start"), F.element_at("turns", -1)["node"].alias("end"), "turns")


def _per_node(blocks: DataFrame, **combine: Callable[[str], Column]) -> DataFrame:
    """Combine a value of each conversation over the members of every node.

    Equal blocks are combined first.  A block without siblings then has the same
    members at all its turns; others are compared turn by turn.
    """
    columns = [f(name).alias(name) for name, f in combine.items()]
    distinct = blocks.groupBy("start", "end").agg(*columns, F.first("turns").alias("turns"))
    siblings = distinct.groupBy("start").agg(F.count(F.lit(1)).alias("siblings"))
    rows = distinct.join(siblings, "start").select("siblings", *combine, F.inline("turns"))
    turn = [F.first(c).alias(c) for c in ("depth", "parent", "chars", "before")]
    refined = rows.filter("siblings > 1").groupBy("node").agg(*columns, *turn)
    return rows.filter("siblings = 1").drop("siblings").unionByName(refined)


def _ends(convs: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node.

    Ids are listed per range, so no list is unbounded, and the lists of a node
    stream through its digest in order.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    lists = convs.groupBy("node", F.expr(f"conv_id div {ID_RANGE}").alias("range")).agg(ids.alias("ids"))
    ordered = lists.repartition("node").sortWithinPartitions("node", "range").select("node.p", "node.q", "ids")
    digests = ordered.mapInArrow(_digests, "p long, q long, ends_sha256 string")
    return digests.select(F.struct("p", "q").alias("node"), "ends_sha256")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def closed() -> dict:
        return {"p": key[0], "q": key[1], "ends_sha256": digest.hexdigest()}

    key = digest = None
    for batch in batches:
        done = []
        for p, q, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if (p, q) == key:
                digest.update(b"," + ids.encode())
            else:
                if key:
                    done.append(closed())
                key, digest = (p, q), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if key:
        yield pa.RecordBatch.from_pylist([closed()])
