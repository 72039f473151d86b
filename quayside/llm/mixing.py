"""Mixing sources to target weights.

Every source is cut into blocks of documents by a content hash. A source's
target size sets how many of its blocks the mix draws (a second pass over the
source begins when the target exceeds its size). A splitting tree deals these
exact block quotas out to the output shards: each node draws the left half's
share of every source from a multivariate hypergeometric distribution. A
shard then takes its own run of each source's permuted blocks, so no draw is
used twice, and orders its rows by a hash.

Only the block that the target cuts through needs its documents in order; all
other documents are decided from one row per source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.text import word_count
from quayside.session import materialize

BLOCK_BITS = 12
BLOCKS = 1 << BLOCK_BITS


@dataclass(frozen=True)
class Share:
    """What the mix takes of one source."""

    source: str | None
    source_size: int
    target: float


def share_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1),
                  share: float = 1.5, cap: float = 2.0) -> list[Share]:
    """Split ``share`` times the total size among the sources by weight.

    Sources in code point order (null last) take the weights in turn. A target
    stops at ``cap`` times its source's size; what is cut off goes to the
    others by weight until no target is above its cap.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    left, free = share * sum(sizes.values()), set(order)
    while free:
        unit = left / math.fsum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= cap * sizes[s]}
        if not full:
            target |= {s: unit * weight[s] for s in free}
            break
        target |= {s: cap * sizes[s] for s in full}
        left = max(0.0, left - cap * sum(sizes[s] for s in full))
        free -= full
    return [Share(s, sizes[s], float(target[s])) for s in order]


def split_quotas(quotas: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Deal block quotas out to shards; returns (source, shard) counts.

    Column sums differ by one at most and row sums equal the quotas.
    """
    out = np.zeros((len(quotas), n_shards), dtype=np.int64)
    todo = [(0, n_shards, np.asarray(quotas, dtype=np.int64))]
    while todo:
        first, last, here = todo.pop()
        if last - first == 1:
            out[:, first] = here
            continue
        middle = (first + last) // 2
        draw = int(here.sum()) * (middle - first) // (last - first)
        rng = np.random.default_rng([seed, first, last])
        left = rng.multivariate_hypergeometric(here, draw, method="marginals")
        todo += [(first, middle, left), (middle, last, here - left)]
    return out


def _stride(n: int) -> int:
    """A step coprime to ``n``, so that its multiples visit every block once."""
    step = max(1, int(n * 0.618))
    while math.gcd(step, n) > 1:
        step += 1
    return step


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             cap: int = 2, n_shards: int = 32, seed: int = 11) -> DataFrame:
    """Add to every document what the mix takes of it.

    New columns (an input column of the same name is replaced): ``size`` in
    words, ``source_size``, ``target`` of its source, ``taken`` words with
    repeats counted, and ``shards``, the output shard of each draw.

    Documents are taken whole. The last one that a source's target reaches is
    taken or left, whichever ends nearer to the target, so a source's taken
    words miss it by half a document at most. Null and empty texts have
    size 0 and are never taken. Repeated rows are documents of their own. The
    source totals and quotas (one row per source) pass through the driver.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    keyed = docs.withColumns({"__order": order, "__block": F.shiftrightunsigned(order, 64 - BLOCK_BITS).cast("int")})
    blocks = materialize(
        keyed.groupBy("source", "__block").agg(F.sum(word_count(F.col("text"))).alias("__words")), "blocks")
    sizes = {r["source"]: int(r["n"]) for r in blocks.groupBy("source").agg(F.sum("__words").alias("n")).collect()}
    shares = share_targets(sizes, weights, share, cap)
    schema = ("source string, __source_size long, __target double, __passes int, __rest long")
    rows = []
    for s in shares:
        take = round(s.target)
        passes = take // s.source_size if s.source_size else 0
        rows.append((s.source, s.source_size, s.target, passes, take - passes * s.source_size))
    wanted = F.broadcast(spark.createDataFrame(rows, schema))
    before = F.sum("__words").over(
        Window.partitionBy("source").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1))
    cuts = {
        r["source"]: (r["__block"], r["need"])
        for r in blocks.withColumn("before", F.coalesce(before, F.lit(0)))
        .join(wanted.withColumnRenamed("source", "__s"), F.expr("source <=> __s"))
        .where("before < __rest and before + __words >= __rest")
        .select("source", "__block", (F.col("__rest") - F.col("before")).alias("need")).collect()
    }
    quotas = [r[3] * BLOCKS + (cuts[r[0]][0] + 1 if r[0] in cuts else 0) for r in rows]
    ends = np.cumsum(split_quotas(quotas, n_shards, seed), axis=1) if rows else []
    table = [
        (r[0], r[1], r[2], r[3], *(cuts.get(r[0], (-1, 0))), q, _stride(q), [int(x) for x in e])
        for r, q, e in zip(rows, quotas, ends, strict=True)
    ]
    plan = F.broadcast(spark.createDataFrame(
        table, "__s string, source_size long, target double, __passes int, __cut int, __need long, "
               "__quota long, __stride long, __ends array<long>"))
    base = keyed.drop("source_size", "target", "size", "taken", "shards").join(plan, F.expr("source <=> __s"))
    size = word_count(F.col("text"))
    at_cut = F.col("__block") == F.col("__cut")
    whole = base.where(~at_cut).withColumn("size", size).withColumn(
        "__last", F.when(F.col("__block") < F.col("__cut"), F.col("size")).otherwise(F.lit(0)).cast("long"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("__order", "doc_id")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    part = base.where(at_cut).withColumn("size", size).withColumn(
        "__open", F.col("__need") - F.coalesce(running, F.lit(0))).withColumn(
        "__last", F.when((F.col("__open") > 0) & (2 * F.col("__open") >= F.col("size")), F.col("size")).otherwise(F.lit(0))).drop("__open")
    out = whole.unionByName(part).withColumn("taken", F.col("__passes") * F.col("size") + F.col("__last"))
    n_draws = F.when(F.col("size") == 0, 0).otherwise(F.col("__passes") + F.when(F.col("__last") > 0, 1).otherwise(0))
    draws = F.when(n_draws > 0, F.sequence(F.lit(1).cast("long"), n_draws.cast("long"))).otherwise(F.expr("array()").cast("array<long>"))
    return out.withColumn("shards", F.transform(draws, lambda n: _shard(n - 1))).select(
        *[c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "taken", "shards")],
        "size", "source_size", "target", "taken", "shards")


def _shard(turn: Column) -> Column:
    """Shard of a block's draw in the given pass over its source."""
    place = ((turn * BLOCKS + F.col("__block")) * F.col("__stride")) % F.col("__quota")
    return F.size(F.filter("__ends", lambda end: end <= place))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: int = 2,
                n_shards: int = 32, seed: int = 11, shard_column: str | None = "shard") -> DataFrame:
    """The mixed corpus: one row per draw of a document, by shard in mixed order.

    Columns are those of ``docs`` and the shard's number under ``shard_column``
    (which replaces a column of that name; without a name only the order
    shows the shards). Documents that the targets leave out, and texts without
    words, do not appear.
    """
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("__row"))
    drawn = plan_mix(rows, weights, share, cap, n_shards, seed).select("*", F.posexplode("shards").alias("__turn", "__shard"))
    mixed = drawn.withColumn("__mix", F.xxhash64(F.lit(seed), "__turn", "doc_id", "text")).repartition(
        "__shard", F.pmod("__mix", F.lit(8))).sortWithinPartitions("__shard", "__mix")
    kept = [F.col("__row")[c].alias(c) for c in docs.columns if c.lower() != (shard_column or "").lower()]
    return mixed.select(*kept, *([F.col("__shard").alias(shard_column)] if shard_column else []))
