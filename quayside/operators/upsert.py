"""Upserts into current-state tables stored as Parquet folders.

Plain Parquet has no MERGE, so an upsert computes the merged table as a
DataFrame and replaces the table through a staging folder. When the batch is
small (a daily delta against a large table) its keys are broadcast after a
size check, so the untouched bulk of the target is streamed once and never
shuffled; above the bound both sides are shuffled on the key. Where a catalog
with ``MERGE`` support is available, ``DataFrame.mergeInto`` is the atomic
alternative.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.ordering import CUSTOMER_VERSION_ORDER, VersionOrder
from quayside.operators.dedup import latest_per_key
from quayside.sinks.storage import path_exists
from quayside.sinks.writers import replace_partitions, replace_staged

# Above this many source keys the merge shuffles instead of broadcasting.
BROADCAST_MAX_KEYS = 2_000_000


class UpsertError(ValueError):
    """The batch cannot be merged (NULL or repeated keys)."""


@dataclass
class SourceCheck:
    rows: int
    null_keys: int
    max_copies: int


def check_source_keys(source: DataFrame, keys: Sequence[str]) -> SourceCheck:
    """One aggregate: rows, rows with a NULL key part, most copies of a key."""
    any_null: Column = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    row = per_key.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("_c"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.max("_c"), F.lit(0)).alias("max_copies"),
    ).first()
    return SourceCheck(int(row["rows"]), int(row["null_keys"]), int(row["max_copies"]))


def require_mergeable(source: DataFrame, keys: Sequence[str]) -> SourceCheck:
    """Refuse a source with a NULL key or a key twice; callers deduplicate
    first (``latest_per_key``)."""
    check = check_source_keys(source, keys)
    if check.null_keys:
        raise UpsertError(f"source has {check.null_keys} rows with a NULL key")
    if check.max_copies > 1:
        raise UpsertError(f"source repeats a key (up to {check.max_copies} copies)")
    return check


def _key_side(source: DataFrame, keys: Sequence[str], source_rows: int | None) -> DataFrame:
    side = source.select(*keys)
    if source_rows is not None and source_rows <= BROADCAST_MAX_KEYS:
        side = F.broadcast(side)
    return side


def merge_frames(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    newer_only: bool = False,
    order: VersionOrder = CUSTOMER_VERSION_ORDER,
    source_rows: int | None = None,
) -> DataFrame:
    """The merged table: target rows of keys absent from the source, plus,
    for the source keys, the source row (source wins) or with ``newer_only``
    whichever of stored and source row comes first in version order."""
    cols = target.columns
    source = source.select(*cols)
    key_side = _key_side(source, keys, source_rows)
    untouched = target.join(key_side, list(keys), "left_anti")
    if not newer_only:
        return untouched.unionByName(source)
    touched = target.join(key_side, list(keys), "left_semi")
    winners = latest_per_key(touched.unionByName(source), keys, order).select(*cols)
    return untouched.unionByName(winners)


def upsert(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    keys: Sequence[str] = ("party_key",),
    newer_only: bool = False,
    order: VersionOrder = CUSTOMER_VERSION_ORDER,
) -> SourceCheck:
    """Merge a deduplicated batch into a current-state table.

    Creates the table when missing; otherwise matched keys are replaced whole
    (or, with ``newer_only``, only by a later version), new keys inserted and
    other rows kept. Nothing is deleted. Rerunning with the same batch leaves
    the table unchanged. Assumes one writer at a time.
    """
    check = require_mergeable(source, keys)
    if not path_exists(spark, target_path):
        source.write.mode("overwrite").parquet(target_path)
        return check
    target = spark.read.schema(source.schema).parquet(target_path)
    merged = merge_frames(target, source, keys, newer_only, order, check.rows)
    replace_staged(spark, merged, target_path)
    return check


def upsert_partition(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    keys: Sequence[str] = ("client_id",),
    partition_col: str = "ingestion_date",
) -> SourceCheck:
    """Upsert on ``keys`` within each partition of the source.

    Only the partitions present in the source are read (partition pruning)
    and rewritten (dynamic overwrite): matched rows are replaced, the
    partition's unmatched rows kept, every other partition untouched.
    """
    all_keys = [*keys, partition_col]
    check = require_mergeable(source, all_keys)
    if not path_exists(spark, target_path):
        source.write.mode("overwrite").partitionBy(partition_col).parquet(target_path)
        return check
    # The touched partitions: one value per loaded day, a short list.
    days = [r[0] for r in source.select(partition_col).distinct().collect()]
    target = spark.read.schema(source.schema).parquet(target_path)
    touched = target.filter(F.col(partition_col).isin(days))
    merged = merge_frames(touched, source, all_keys, source_rows=check.rows)
    replace_partitions(merged, target_path, [partition_col])
    return check


def upsert_metrics(source: DataFrame, target: DataFrame, keys: Sequence[str] = ("party_key",)) -> DataFrame:
    """What an upsert of ``source`` does to ``target``: inserted, updated,
    unchanged and untouched rows (NULL equals NULL when comparing rows)."""
    cols = [c for c in target.columns if c not in keys]
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    joined = s.join(t, list(keys), "full_outer")
    same: Column = F.lit(True)
    for c in cols:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
    in_s = F.col("_in_s").isNotNull()
    in_t = F.col("_in_t").isNotNull()
    return joined.agg(
        F.count_if(in_s & ~in_t).alias("inserted_count"),
        F.count_if(in_s & in_t & ~same).alias("updated_count"),
        F.count_if(in_s & in_t & same).alias("unchanged_count"),
        F.count_if(~in_s & in_t).alias("untouched_count"),
    )
