"""Histories: which state a key had from when until when, and what changed
from one observation to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.ordering import VersionOrder
from quayside.operators.dedup import latest_per_key


def periods(versions: DataFrame, key: str, time: str, state: Sequence[str], order: VersionOrder, span: str = "week") -> DataFrame:
    """Gap-free periods of equal state: ``key``, ``valid_from``, ``valid_to``
    (exclusive, null for the last one) and the ``state`` columns.

    Rows without key or time are left out; of several at one time the first in
    ``order`` counts. Every key's rows are ordered within spans of time only,
    so the rows of a hot key are dealt to many tasks; how one span continues
    the one before is settled on a single row per key and span.
    """
    rows = latest_per_key(versions.where(F.col(key).isNotNull() & F.col(time).isNotNull()), [key, time], order).select(
        key, F.date_trunc(span, time).alias("__span"), F.col(time).alias("valid_from"), F.struct(*state).alias("__state"))
    inside = Window.partitionBy(key, "__span").orderBy("valid_from")
    starts = rows.withColumns({"__at": F.row_number().over(inside), "__before": F.lag("__state").over(inside)}).where(
        (F.col("__at") == 1) | ~F.col("__state").eqNullSafe(F.col("__before")))

    spans = Window.partitionBy(key).orderBy("__span")
    edges = starts.groupBy(key, "__span").agg(
        F.min_by("__state", "valid_from").alias("first"), F.max_by("__state", "valid_from").alias("last"),
        F.min("valid_from").alias("begins"), F.min(F.when(F.col("__at") > 1, F.col("valid_from"))).alias("changes"))
    follows = F.lag("last").over(spans).isNotNull() & F.col("first").eqNullSafe(F.lag("last").over(spans))
    edges = edges.withColumn("continues", follows).withColumn("start", F.when(F.col("continues"), F.col("changes")).otherwise(F.col("begins")))
    later = spans.rowsBetween(1, Window.unboundedFollowing)
    edges = edges.select(key, "__span", "continues", F.first("start", ignorenulls=True).over(later).alias("next"))

    kept = starts.join(edges, [key, "__span"]).where(~((F.col("__at") == 1) & F.col("continues")))
    return kept.select(key, "valid_from", F.coalesce(F.lead("valid_from").over(inside), "next").alias("valid_to"), "__state.*")


def changes_between(observed: DataFrame, key: str, day: str, values: Sequence[str]) -> DataFrame:
    """Observations whose ``values`` differ from the key's latest earlier one,
    with ``previous_`` day and values; null equals null. A key's first
    observation is no change. ``observed`` has one row per key and day."""
    before = Window.partitionBy(key).orderBy(day)
    last = lambda c: F.lag(c).over(before).alias(f"previous_{c}")
    pairs = [c for v in values for c in (f"previous_{v}", v)]
    differs = F.lit(False)
    for v in values:
        differs = differs | ~F.col(v).eqNullSafe(F.col(f"previous_{v}"))
    return observed.select(key, day, *values, last(day), *map(last, values)).where(
        F.col(f"previous_{day}").isNotNull() & differs).select(key, day, f"previous_{day}", *pairs)
