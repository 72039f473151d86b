"""Nearest neighbours by inner product with a hash-prefix forest.

Every tree gives a vector a long string of bits, one per random direction. A
tree is the sorted array of these strings. A query descends each tree to its
longest matching prefix, then all trees ascend together, one bit at a time,
until enough candidates share a prefix with the query. Candidates are scored
exactly.

Vectors are dealt to shards of bounded size, each with a whole forest, and the
stated queries stream through every shard. Equal vectors are searched once and
keep their smallest ids, which is all that the result can show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.tables import ship_package, store

SHARD_ROWS = 60_000


@dataclass(frozen=True)
class Forest:
    """Shape of a forest. More trees and a larger share of a shard's vectors
    as candidates find more true neighbours; a query is compared with at least
    ``least_candidates`` vectors, or all if there are fewer."""

    trees: int = 96
    bits: int = 24
    candidate_share: float = 0.35
    least_candidates: int = 2_000
    seed: int = 5


class ForestIndex:
    """The forest over one shard."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, shape: Forest):
        self.vectors, self.ids, self.shape = vectors, ids, shape
        rng, d = np.random.default_rng(shape.seed), vectors.shape[1]
        # orthogonal directions within a tree cut space more evenly
        self.planes = [
            np.concatenate([np.linalg.qr(rng.standard_normal((d, d)))[0] for _ in range(-(-shape.bits // d))], axis=1)[:, :shape.bits]
            for _ in range(shape.trees)]
        strings = [self._strings(vectors, p) for p in self.planes]
        self.order = [np.argsort(s, kind="stable").astype(np.int32) for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order, strict=True)]

    def _strings(self, vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (vectors @ planes > 0) @ (1 << np.arange(self.shape.bits)[::-1])

    def search(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and scores of the ``k`` best vectors of each query."""
        strings = [self._strings(queries, p) for p in self.planes]
        least = self.shape.least_candidates
        wanted = np.inf if len(self.ids) <= least else max(least, self.shape.candidate_share * len(self.ids))
        low = np.zeros((self.shape.trees, len(queries)), dtype=np.int64)
        high = np.zeros_like(low)
        climbing = np.arange(len(queries))
        out = [(np.zeros(0, dtype=np.int64), np.zeros(0))] * len(queries)
        for cut in range(self.shape.bits + 1):
            for t, (s, tree) in enumerate(zip(strings, self.sorted, strict=True)):
                prefix = s[climbing] >> cut
                low[t, climbing] = np.searchsorted(tree, prefix << cut)
                high[t, climbing] = np.searchsorted(tree, (prefix + 1) << cut)
            # trees share candidates, so enough places may still be too few vectors
            last = cut == self.shape.bits
            enough = climbing[((high - low)[:, climbing].sum(axis=0) >= wanted) | last]
            done = np.zeros(len(queries), dtype=bool)
            for i in enough:
                near = np.zeros(len(self.ids), dtype=bool)
                for t, order in enumerate(self.order):
                    near[order[low[t, i]:high[t, i]]] = True
                rows = np.flatnonzero(near)
                if last or len(rows) >= wanted:
                    out[i], done[i] = self._best(rows, queries[i], k), True
            climbing = climbing[~done[climbing]]
            if not len(climbing):
                break
        return out

    def _best(self, rows: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self.vectors[rows] @ query
        if len(rows) > k:
            best = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[best], scores[best]
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[first], scores[first]


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, forest: Forest | None = None) -> DataFrame:
    """The ``k`` nearest found vectors of every query row, nearest first.

    Both tables have ``vec_id`` and ``embedding``; queries are rows of
    ``vectors`` and never find themselves. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the inner product in double precision; ties go
    to the smaller ``vec_id``. Rows whose vector is null, zero or holds null or
    non-finite components take no part. Vectors of different length never meet.
    """
    forest, spark = forest or Forest(), vectors.sparkSession
    ship_package(spark)
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        _usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    asked = clean(queries)
    smallest = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = store(
        clean(vectors).withColumn("__n", smallest).where(F.col("__n") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = -(-distinct.count() // SHARD_ROWS) or 1
    rows = distinct.select(F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"),
                           F.lit(False).alias("asks"), "embedding", "ids")
    asking = asked.select("embedding").distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "embedding",
        F.lit(None).cast("array<long>").alias("ids"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a shard's vectors come first, then the queries
        held, shard, index = [], None, {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for value in table["shard"].unique().to_pylist():
                if value != shard:
                    held, shard, index = [], value, {}
                own = table.filter(pc.equal(table["shard"], value))
                held.append(own.filter(pc.invert(own["asks"])))
                queries = own.filter(own["asks"])["embedding"].to_pylist()
                for d in {len(q) for q in queries}:
                    if d not in index:
                        index[d] = _index_of(pa.concat_tables(held), d, forest)
                    if index[d]:
                        yield _found(*index[d], [q for q in queries if len(q) == d], k + 1)

    found = rows.unionByName(asking).repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(
        search, "embedding array<double>, ids array<long>, score double")
    best = Window.partitionBy("embedding").orderBy(F.desc("score"), "vec_id")
    # one more than asked for, as a query may find itself
    near = found.select("embedding", "score", F.explode("ids").alias("vec_id")).withColumn(
        "__n", F.row_number().over(best)).where(F.col("__n") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("__n"))
    return (
        asked.withColumnRenamed("vec_id", "query_id").join(near, "embedding").where("query_id != vec_id")
        .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def _index_of(rows: pa.Table, d: int, forest: Forest) -> tuple[ForestIndex, pa.Array] | None:
    own = rows.filter(pc.equal(pc.list_value_length(rows["embedding"]), d)).combine_chunks()
    if not len(own):
        return None
    vectors = own["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, d)
    ids = own["ids"].combine_chunks()
    return ForestIndex(vectors, pc.list_element(ids, 0).to_numpy(), forest), ids


def _found(index: ForestIndex, ids: pa.Array, queries: list[list[float]], k: int) -> pa.RecordBatch:
    results = index.search(np.array(queries), k)
    rows = np.concatenate([r for r, _ in results])
    asked = np.repeat(np.arange(len(queries)), [len(r) for r, _ in results])
    return pa.record_batch({
        "embedding": pa.array(queries, pa.list_(pa.float64())).take(pa.array(asked)),
        "ids": ids.take(pa.array(rows)), "score": pa.array(np.concatenate([s for _, s in results]))})
