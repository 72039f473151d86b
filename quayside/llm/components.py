"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import discard, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge, itself excepted.

    ``edges`` has long columns ``a`` and ``b``. Returns ``node`` and
    ``component``; a component's smallest node has no row. Stars are drawn in
    turn around every node's smallest neighbour until nothing changes, which
    takes few steps even for long chains. Every step is a written table.
    """
    now = store(_downward(edges), "edges")
    seen = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()) != seen:
        seen = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("k")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = store(large.distinct(), "edges")
        discard(now)
        first = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(first.withColumnRenamed("a", "k"), F.col("a") == F.col("k")).select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        now = store(_downward(rest.unionByName(first.withColumnRenamed("m", "b"))), "edges")
        discard(large)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
