"""Prefix trie of conversations: which turns many conversations begin with,
and how many words need not be read again if a shared beginning is kept.

Turns are hashed in blocks of fixed length. Every block's digest covers the
digest before it, so conversations with equal digests agree up to there, and
one grouping finds all distinct blocks with their conversations. Single turns
are looked at in distinct blocks only, and grouped again only where several
blocks begin with the same turn and then diverge.

Sums over subtrees need no walk through the tree. Each node belongs to its
smallest conversation, which also owns all deeper nodes on its own path. What
conversations own, added up over the members of a node, is therefore the sum
over its subtree, except for nodes above it that its own smallest
conversation brings along; those are subtracted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.tables import store

BLOCK_TURNS = 4
WORD = r"[^\x20\x09-\x0D]+"
ROOT = ""


def _digest(before: Column, turns: Column) -> Column:
    return F.md5(F.concat(before, F.array_join(F.transform(turns, lambda t: t["digest"]), "")))


def conversation_blocks(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Blocks of successive turns: ``conv_id``, ``start`` (turns before),
    digests ``before`` and ``after``, ``first`` (up to the block's first turn),
    ``items`` (digest and number of words of each turn), words in the ``rest``
    of the conversation, and whether it is the ``last`` block."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    item = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    items = turns.select("conv_id", item.alias("item")).groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list("item")), lambda t: F.struct(t["digest"], t["words"])).alias("items"))
    cut = lambda i: F.slice("items", i * block_turns + 1, F.lit(block_turns))
    numbers = F.sequence(F.lit(0), F.ceil(F.size("items") / block_turns).cast("int") - 1)
    digests = F.aggregate(numbers, F.array(F.lit(ROOT)), lambda known, i: F.concat(
        known, F.array(_digest(F.element_at(known, -1), cut(i)))))
    blocks = items.withColumn("digests", digests).select("*", F.explode(numbers).alias("i")).select(
        "conv_id", (F.col("i") * block_turns).alias("start"), F.get("digests", F.col("i")).alias("before"),
        F.get("digests", F.col("i") + 1).alias("after"), cut(F.col("i")).alias("own"),
        _words(F.slice("items", (F.col("i") + 1) * block_turns + 1, F.size("items"))).alias("rest"),
        ((F.col("i") + 1) * block_turns >= F.size("items")).alias("last"))
    return blocks.withColumnRenamed("own", "items").withColumn("first", _digest(F.col("before"), F.slice("items", 1, 1)))


def _words(items: Column) -> Column:
    return F.aggregate(items, F.lit(0).cast("long"), lambda total, t: total + t["words"])


def _sum_by_node(blocks: DataFrame, *values: str) -> DataFrame:
    """Nodes below the root, with ``values`` added up over the conversations
    that pass through them: ``key``, ``parent``, ``depth``, ``words``,
    ``n_convs``, ``conv_id`` (the smallest) and ``inside`` (words from here to
    the end of the blocks)."""
    sums = [F.sum(v).alias(v) for v in values]
    same = [F.first(c).alias(c) for c in ("start", "before", "first", "items")]
    distinct = blocks.groupBy("after").agg(*same, F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *sums)
    diverging = distinct.groupBy("first").agg((F.min("after") != F.max("after")).alias("diverging"))
    turn = F.explode(F.sequence(F.lit(1), F.size("items"))).alias("i")
    nodes = distinct.join(diverging, "first").select("*", turn).select(
        _digest(F.col("before"), F.slice("items", F.lit(1), F.col("i"))).alias("key"),
        F.when(F.col("i") == 1, F.col("before")).otherwise(
            _digest(F.col("before"), F.slice("items", F.lit(1), F.greatest(F.col("i") - 1, F.lit(1))))).alias("parent"),
        (F.col("start") + F.col("i")).alias("depth"), F.get("items", F.col("i") - 1)["words"].alias("words"), "n_convs", "conv_id",
        (F.col("n_convs") * _words(F.slice("items", F.col("i"), F.size("items")))).alias("inside"), *values, "diverging")
    merged = nodes.where("diverging").groupBy("key").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "words")], F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.sum("inside").alias("inside"), *sums)
    return nodes.where("not diverging").drop("diverging").unionByName(merged)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conversation ids that end at each ``key``,
    joined by commas. Ids are read in order, never gathered."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for own, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if own == key:
                    state.update(b",%d" % conv_id)
                    continue
                if state:
                    done.append((key, state.hexdigest()))
                key, state = own, hashlib.sha256(b"%d" % conv_id)
            yield pa.record_batch([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["key", "ends_sha256"])
        if state:
            yield pa.record_batch([pa.array([key]), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])

    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "key string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """A row for every distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn`` (null first, equal ones in a fixed order), null roles
    and texts count as empty, rows without ``conv_id`` and other columns are
    ignored. ``conversations`` may list the ids, so that those without any
    turn count too. Without conversations there are no rows.

    Returns ``key`` and ``parent`` (digests; the root has an empty key and no
    parent), ``conv_id`` (smallest conversation that begins so), ``depth`` in
    turns, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    below or here without children), ``saved_tokens`` (words of all but one
    reading of every turn here or below) and ``ends_sha256`` (digest of the
    ids of conversations that end here).
    """
    turns = turns.where("conv_id is not null")
    ids = (turns if conversations is None else conversations.where("conv_id is not null")).select("conv_id").distinct()
    blocks = store(conversation_blocks(turns, block_turns), "blocks")
    whole = ids.join(blocks.where("start = 0").select(
        "conv_id", (F.col("rest") + _words(F.col("items"))).alias("rest")), "conv_id", "left").withColumn(
        "rest", F.coalesce("rest", F.lit(0)))
    root = whole.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("rest").alias("rest")).where(
        "n_convs > 0").select(F.lit(ROOT).alias("key"), F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"),
                              F.lit(0).cast("long").alias("words"), "n_convs", "conv_id", F.lit(0).cast("long").alias("inside"), "rest")
    nodes = store(_sum_by_node(blocks, "rest").unionByName(root), "nodes")

    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    above = F.sum("words").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1))
    nodes = store(nodes.join(children.withColumnRenamed("parent", "key"), "key", "left").withColumns(
        {"n_children": F.coalesce("n_children", F.lit(0)), "above": F.coalesce(above, F.lit(0))}), "nodes")
    owned = nodes.groupBy("conv_id").agg(F.sum("words").alias("owned"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _sum_by_node(blocks.join(owned, "conv_id", "left").fillna(0, ["owned", "leaves"]), "owned", "leaves").select(
        "key", "owned", "leaves").unionByName(
        owned.agg(F.sum("owned").alias("owned"), F.sum("leaves").alias("leaves")).select(F.lit(ROOT).alias("key"), "owned", "leaves"))

    last = ids.join(blocks.where("last").select("conv_id", F.col("after").alias("key")), "conv_id", "left")
    ends = _end_digests(last.withColumn("key", F.coalesce("key", F.lit(ROOT))))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = hashlib.sha256().hexdigest()
    return nodes.join(below, "key").join(ends, "key", "left").join(parents, "parent", "left").select(
        "key", "parent", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), (F.col("rest") + F.col("inside") - F.col("owned") + F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
