"""Approximate statistics that stay cheap at any scale.

Distinct keys use mergeable theta sketches: a day's sketch has a bounded size
whatever the number of keys, and sketches of parts union to the same estimate
as one pass over the whole. Lag percentiles use ``percentile_approx``
(a mergeable quantile summary with a rank error of ``1 / accuracy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_key_sketches(df: DataFrame, key: str = "party_key", time: str = "source_updated_at",
                          lg_entries: int = 14) -> DataFrame:
    """One sketch of the keys per business day (binary, mergeable)."""
    rows = df.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
    return rows.groupBy(F.to_date(time).alias("update_date")).agg(
        F.theta_sketch_agg(F.col(key), lg_entries).alias("sketch")
    )


def merge_sketches(*parts: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Union per-day sketches computed over separate parts of the input."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("update_date").agg(F.theta_union_agg("sketch", lg_entries).alias("sketch"))


def approx_distinct_keys_by_day(df: DataFrame, key: str = "party_key", time: str = "source_updated_at",
                                lg_entries: int = 14) -> DataFrame:
    """Estimated distinct keys per business day (relative standard error
    about 0.8% at the default sketch size; exact for small days)."""
    return distinct_key_estimates(merge_sketches(distinct_key_sketches(df, key, time, lg_entries), lg_entries=lg_entries))


def distinct_key_estimates(merged: DataFrame) -> DataFrame:
    """Estimates from sketches that went through ``merge_sketches``, which makes
    them independent of how the input was split."""
    return merged.select(
        "update_date", F.theta_sketch_estimate("sketch").cast("double").alias("approx_distinct_keys")
    ).orderBy("update_date")


def arrival_lag_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per business day: exact row count and approximate p50/p95/p99 of the
    arrival lag in seconds (negative when arrival precedes business time)."""
    rows = df.filter(F.col("ingested_at").isNotNull() & F.col("source_updated_at").isNotNull())
    lag = (F.unix_micros("ingested_at") - F.unix_micros("source_updated_at")) / F.lit(1_000_000.0)
    agg = rows.groupBy(F.to_date("source_updated_at").alias("update_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "update_date",
        "row_count",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    ).orderBy("update_date")


def heavy_keys(df: DataFrame, share: float = 0.01, key: str = "party_key") -> DataFrame:
    """Keys holding at least ``share`` of the rows, with their counts.

    Counts per key are aggregated partially in every task before the shuffle,
    so the exchange carries one row per key and task and a hot key costs no
    more than a cold one. The total is summed from the same per-key table
    (the optimizer reuses its exchange), so the data is read once. The counts
    are exact, which satisfies any approximation bound.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_count"))
    total = per_key.agg(F.sum("approx_count").alias("_n"))
    return (
        per_key.filter(F.col(key).isNotNull())
        .crossJoin(total)
        .filter(F.col("approx_count") >= F.col("_n") * F.lit(share))
        .select(key, "approx_count")
        .orderBy(F.col("approx_count").desc(), F.col(key))
    )
