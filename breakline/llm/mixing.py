"""Mix sources to target weights, by fixed-length blocks of words.

The words of each source, document after document, form one stream that is cut
into blocks of equal length.  Every source is drawn as many blocks as its
target asks.  Each draw goes to an output shard at random, so that the sources
in a shard are a multinomial draw whose totals still meet the targets.  A
pseudorandom permutation per source and pass turns the number of a draw into
the index of a block, and a join by index fetches the words.

Everything is built-in column functions.  Stream offsets come from two levels
of running sums, so no task handles a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakline.llm.columns import SPACE, WORD, with_row_keys
from breakline.operators.ordering import with_position
from breakline.session import materialize

#: Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: How often a source may be repeated to meet its target.
MAX_REPEATS = 3
BLOCK_WORDS = 256
#: A source has at least this many blocks if it has as many words.
LEAST_BLOCKS = 64
#: Blocks drawn by one row.
DRAWS = 4096
SHARD_BLOCKS = 4096
#: Primes that no block count divides; they drive the permutations.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549, 2147483543, 2147483497)


def sizes(docs: DataFrame, *others: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(doc_id, source, text_hash, size)``: words in every row's text, 0 for null.

    ``others`` are further columns to keep.
    """
    text = docs[text_col]
    count = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].alias("source"), F.xxhash64(text).alias("text_hash"), count.alias("size"), *others
    )


def source_targets(counted: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``(sid, source, source_size, n_docs, target)``.

    The targets share the total size by weight; none exceeds ``max_repeats``
    times its source, and what is cut there is shared again by weight.  Each
    pass needs one row of sums, whatever the number of sources.
    """
    sources = counted.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    placed = with_position(sources, [F.col("source").asc_nulls_last()], "sid")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("sid") - 1) % len(weights) + 1).cast("int"))
    rows = materialize(placed.withColumn("weight", weight).withColumn("most", max_repeats * F.col("source_size")))
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        total, fixed, open_weight, now = rows.agg(
            F.sum("source_size"),
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)),
            F.count(F.when(full, 1)),
        ).first()
        if not total or not open_weight or now == capped:
            break
        level, capped = (total - fixed) / open_weight, now
    target = F.least(F.col("most").cast("double"), F.lit(float(level)) * F.col("weight"))
    return rows.select("sid", "source", "source_size", "n_docs", target.alias("target"))


def _block_words(block_words: int) -> Column:
    return F.greatest(F.least(F.lit(block_words), F.ceil(F.col("source_size") / LEAST_BLOCKS)), F.lit(1)).cast("long")


def streams(counted: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document with its source's figures and its first word's offset.

    A source of n documents is dealt to about sqrt(n) parts of sqrt(n) documents,
    so neither the sums inside a part nor those over the parts get long.
    """
    named = targets.withColumnRenamed("source", "named")
    rows = counted.join(named, counted["source"].eqNullSafe(F.col("named"))).drop("named")
    groups = F.ceil(F.sqrt("n_docs"))
    rows = materialize(rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), groups)))
    before = Window.partitionBy("sid").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("sid", "part").agg(F.sum("size").alias("words"))
    starts = parts.select("sid", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("sid", "part").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(starts, ["sid", "part"]).withColumn("offset", F.col("start") + F.col("inside")).drop("part", "start", "inside")


def _permuted(index: Column, count: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of ``0 .. count - 1``, applied to ``index``."""
    prime = F.element_at(F.array(*map(F.lit, PRIMES)), (F.pmod(F.xxhash64(*seed), F.lit(len(PRIMES))) + 1).cast("int"))
    factor, shift = prime % count, F.pmod(F.xxhash64(*seed, F.lit("shift")), count)
    # Products of larger counts need more than 64 bits.
    wide = (index.cast("decimal(19,0)") * factor.cast("decimal(10,0)") + shift.cast("decimal(19,0)")) % count.cast("decimal(19,0)")
    return F.when(count < 2**31, (index * factor + shift) % count).otherwise(wide.cast("long"))


def draws(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The blocks of the mix: ``(shard, slot, sid, block)``, repeats included."""
    plan = targets.filter("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / _block_words(block_words)))
    plan = plan.withColumn("draws", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
    shards = F.lit(1 + (plan.agg(F.coalesce(F.sum("draws"), F.lit(0))).first()[0]) // SHARD_BLOCKS)
    runs = plan.filter("draws > 0").select(
        "sid", "blocks", "draws", F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1, F.lit(DRAWS).cast("long"))).alias("run")
    )
    last = F.least(F.col("run") + DRAWS, F.col("draws")) - 1
    each = runs.repartition("sid", "run").select("sid", "blocks", F.explode(F.sequence("run", last)).alias("draw"))
    lap = F.floor(F.col("draw") / F.col("blocks"))
    return each.select(
        F.pmod(F.xxhash64("sid", "draw"), shards).alias("shard"),
        F.concat_ws("-", "sid", "draw").alias("slot"),
        "sid",
        _permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.col("sid"), lap).alias("block"),
    )


def pieces(placed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents cut at block borders; ``start`` counts a document's words.

    A document without words has one row with a null block and no words.
    """
    length = _block_words(block_words)
    rows = placed.withColumn("length", length).withColumn("end", F.col("offset") + F.col("size"))
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("offset") / length), F.floor((F.col("end") - 1) / length)))
    rows = rows.select("*", F.explode_outer(blocks).alias("block"))
    first = F.greatest(F.col("offset"), F.col("block") * F.col("length"))
    words = F.least(F.col("end"), (F.col("block") + 1) * F.col("length")) - first
    return rows.withColumn("start", first - F.col("offset")).withColumn("words", F.coalesce(words, F.lit(0))).drop("length", "end")


def words_taken(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document the mix takes, repeats counted.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of
    the source) and ``taken`` for every row.  Rows equal in id, source and text
    are told apart by nothing, so they come back in any order.  An empty table
    gives an empty result.
    """
    counted = materialize(sizes(docs))
    targets = materialize(source_targets(counted))
    drawn = draws(targets, block_words).groupBy("sid", "block").agg(F.count(F.lit(1)).alias("times"))
    cut = pieces(streams(counted, targets), block_words)
    taken = F.sum(F.col("words") * F.coalesce(F.col("times"), F.lit(0))).cast("long")
    keys = ["sid", "offset", "doc_id", "source", "text_hash", "size", "source_size", "target"]
    found = cut.join(drawn, ["sid", "block"], "left").groupBy(*keys).agg(taken.alias("taken"), F.count_if(F.col("block").isNull()).alias("n"))
    copies = F.explode(F.array_repeat(F.lit(0), F.greatest(F.col("n"), F.lit(1)).cast("int")))
    return found.select("doc_id", "source", "size", "source_size", "target", "taken", copies.alias("copy")).drop("copy")


def mixed(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: one row per drawn piece of a document, shard after shard.

    The rows of an output shard lie in one partition, in the order of its slots.

    Rows have the columns of ``docs``, with ``text`` cut to the piece and
    ``n_chars``, if present, set to its length.  Pieces keep their white space,
    except before a document's first word.  Documents without words give none;
    every row counts, whatever its id.
    """
    keyed, key = with_row_keys(docs)
    counted = materialize(sizes(keyed, key))
    targets = materialize(source_targets(counted))
    cut = pieces(streams(counted, targets), block_words).filter("block is not null")
    taken = draws(targets, block_words).join(cut, ["sid", "block"]).groupBy(key).agg(
        F.collect_list(F.struct("start", "words", "shard", "slot")).alias("cuts")
    )
    rows = keyed.select(key, F.struct(*docs.columns).alias("row")).join(taken, key)
    apart = F.split(F.regexp_replace("row.text", f"^[{SPACE}]+", ""), f"(?<=[{SPACE}])(?=[^{SPACE}])")
    parts = rows.select("row", "cuts", apart.alias("words"))
    text = lambda c: F.array_join(F.slice("words", (c["start"] + 1).cast("int"), c["words"].cast("int")), "")
    drawn = F.transform("cuts", lambda c: F.struct(c["shard"].alias("shard"), c["slot"].alias("slot"), text(c).alias("text")))
    flat = parts.select("row", F.explode(drawn).alias("drawn")).select("row", "drawn.*")
    flat = flat.repartition("shard").sortWithinPartitions("shard", "slot")
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return flat.select(*(own.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))
