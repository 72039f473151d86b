"""Duplicate, reconciliation, rejection and skew reports.

Wherever a report needs several counts of the same rows they come from one
aggregate (conditional counts) rather than one scan per count; per-key
statistics are partially aggregated before their shuffle, so a hot key costs
one row per task there; joining them back to rows relies on adaptive
skew-join splitting for the hot key's partition.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import half_up_pct, strict_date
from quayside.functions.rules import (
    Rule,
    as_date,
    country_invalid,
    customer_violations,
    no_violation,
)

LAYER_ORDER = [
    "bronze_raw_customers",
    "silver_customers_enriched",
    "silver_customers_valid",
    "silver_customers_quarantine",
    "gold_customer_curated",
]


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def _is_gold(as_of: dt.date | str | None, rules: Sequence[Rule] | None = None) -> Column:
    return no_violation(rules if rules is not None else customer_violations(as_of))


def duplicate_details(
    raw: DataFrame,
    key: str = "party_key",
    time: str = "source_updated_at",
    detail: Sequence[str] = ("name", "country", "source_updated_at", "ingested_at", "is_deleted"),
) -> DataFrame:
    """Every row of each non-NULL key occurring more than once, with the
    key's copy count, distinct business times and time range.

    Keys holding over a thousandth of all rows (under a thousand keys, however
    large the table) are joined by broadcast, so their rows never meet in one
    task; the rows of all other keys are shuffled.
    """
    keyed = raw.filter(F.col(key).isNotNull())
    stats = (
        keyed.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct(F.col(time)).alias("distinct_timestamps"),
            F.min(time).alias("earliest_update"),
            F.max(time).alias("latest_update"),
        )
        .filter(F.col("record_count") > 1)
    )
    total = keyed.agg(F.count(F.lit(1)).alias("_total"))
    is_hot = F.col("record_count") * 1000 > F.col("_total")
    marked = stats.crossJoin(F.broadcast(total))  # one row
    hot = F.broadcast(marked.filter(is_hot).drop("_total"))
    rows = keyed.select(key, *dict.fromkeys(c for c in detail if c != key))
    cold = rows.join(F.broadcast(marked.filter(is_hot).select(key)), key, "left_anti")
    joined = rows.join(hot, key).unionByName(cold.join(marked.filter(~is_hot).drop("_total"), key))
    return joined.select(
        key, "record_count", "distinct_timestamps", "earliest_update", "latest_update", *detail
    ).orderBy(F.col("record_count").desc(), F.col(key).asc(), F.col(time).desc())


def duplicate_keys(curated: DataFrame, key: str = "party_key") -> DataFrame:
    """Keys occurring more than once; empty when curation deduplicates."""
    return (
        curated.groupBy(key)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc(), F.col(key))
    )


def duplicate_histogram(raw: DataFrame, key: str = "party_key") -> DataFrame:
    """How many keys have each number of copies (NULL counts as one key)."""
    per_key = raw.groupBy(key).agg(F.count(F.lit(1)).alias("records_per_key"))
    return (
        per_key.groupBy("records_per_key")
        .agg(F.count(F.lit(1)).alias("num_keys"))
        .withColumn("total_records", F.col("records_per_key") * F.col("num_keys"))
        .orderBy("records_per_key")
    )


def reconcile_counts(raw: DataFrame, as_of: dt.date | str | None = None, key: str = "party_key") -> DataFrame:
    """Raw records and distinct keys against gold rows, in one scan."""
    agg = raw.agg(
        F.count(F.lit(1)).alias("raw_total_records"),
        F.count_distinct(F.col(key)).alias("raw_distinct_keys"),
        F.count_if(_is_gold(as_of)).alias("curated_total_records"),
    )
    return agg.select(
        "raw_total_records",
        "raw_distinct_keys",
        "curated_total_records",
        (F.col("raw_distinct_keys") - F.col("curated_total_records")).alias("missing_keys"),
        half_up_pct(F.col("curated_total_records"), F.col("raw_distinct_keys")).alias("coverage_pct"),
    )


def reconcile_by_date(raw: DataFrame, as_of: dt.date | str | None = None, key: str = "party_key",
                      time: str = "source_updated_at") -> DataFrame:
    """Per business day: distinct keys and records against gold rows.

    Gold rows are a subset of raw rows, so both sides come from one grouping;
    ``curated_count`` is NULL on days without gold rows.
    """
    agg = raw.groupBy(F.to_date(F.col(time)).alias("update_date")).agg(
        F.count_distinct(F.col(key)).alias("raw_distinct_keys"),
        F.count(F.lit(1)).alias("raw_total_records"),
        F.count_if(_is_gold(as_of)).alias("_gold"),
    )
    curated = F.when(F.col("_gold") > 0, F.col("_gold"))
    return agg.select(
        "update_date",
        "raw_distinct_keys",
        "raw_total_records",
        curated.alias("curated_count"),
        (F.col("raw_distinct_keys") - F.coalesce(curated, F.lit(0))).alias("delta"),
    ).orderBy(F.col("update_date").desc())


def layer_counts(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Row count of the five layers, in pipeline order, from one scan."""
    agg = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is_gold(as_of)).alias("valid"),
    )
    counts = {
        "bronze_raw_customers": F.col("n"),
        "silver_customers_enriched": F.col("n"),
        "silver_customers_valid": F.col("valid"),
        "silver_customers_quarantine": F.col("n") - F.col("valid"),
        "gold_customer_curated": F.col("valid"),
    }
    return agg.select(
        _rows(
            [
                F.struct(F.lit(i).alias("pos"), F.lit(name).alias("layer"), counts[name].alias("record_count"))
                for i, name in enumerate(LAYER_ORDER)
            ]
        )
    ).orderBy("pos").select("layer", "record_count")


def quarantine_listing(quarantine: DataFrame) -> DataFrame:
    """Rejected rows with their reasons, newest check first."""
    return quarantine.select(
        "party_key", "name", "country", "dob", "source_updated_at", "ingested_at",
        "dq_reasons", "dq_checked_at",
    ).orderBy(F.col("dq_checked_at").desc())


def rejection_breakdown(enriched: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Quarantined rows per reason and as a share of quarantined rows (the
    shares can sum past 100). One aggregate; no explode, no second scan for
    the denominator."""
    agg = enriched.agg(
        F.count_if("is_quarantined").alias("_q"),
        *[
            F.count_if(F.col("is_quarantined") & F.array_contains("dq_reasons", r)).alias(f"_r{i}")
            for i, r in enumerate(reasons)
        ],
    )
    per_reason = agg.select(
        "_q",
        _rows(
            [
                F.struct(F.lit(r).alias("reason"), F.col(f"_r{i}").alias("violation_count"))
                for i, r in enumerate(reasons)
            ]
        ),
    )
    return (
        per_reason.filter(F.col("violation_count") > 0)
        .select(
            "reason",
            "violation_count",
            half_up_pct(F.col("violation_count"), F.col("_q")).alias("pct_of_rejections"),
        )
        .orderBy(F.col("violation_count").desc(), F.col("reason"))
    )


def rejection_trend(enriched: DataFrame) -> DataFrame:
    """Rejected over enriched rows per check day; days without rejections
    are absent."""
    agg = enriched.groupBy(F.to_date("dq_checked_at").alias("check_date")).agg(
        F.count_if("is_quarantined").alias("rejected_count"),
        F.count(F.lit(1)).alias("enriched_count"),
    )
    return (
        agg.filter(F.col("rejected_count") > 0)
        .withColumn("rejection_rate_pct", half_up_pct(F.col("rejected_count"), F.col("enriched_count")))
        .orderBy(F.col("check_date").desc())
    )


def violation_profile(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Always five rows: counts of five kinds of violation, from one scan."""
    day = F.lit(as_date(as_of))
    kinds = [
        ("party_key_null", F.col("party_key").isNull()),
        ("source_updated_at_null", F.col("source_updated_at").isNull()),
        ("ingested_before_source", F.col("ingested_at") < F.col("source_updated_at")),
        ("invalid_country", country_invalid()),
        ("dob_future", strict_date(F.col("dob")) > day),
    ]
    agg = raw.agg(*[F.count_if(cond).alias(f"_k{i}") for i, (_, cond) in enumerate(kinds)])
    return agg.select(
        _rows(
            [
                F.struct(F.lit(name).alias("violation"), F.col(f"_k{i}").alias("count"))
                for i, (name, _) in enumerate(kinds)
            ]
        )
    ).orderBy(F.col("count").desc(), F.col("violation"))


def key_skew_profile(raw: DataFrame, key: str = "party_key", top: int = 20) -> DataFrame:
    """The ``top`` most frequent keys against the median rows per key.

    The median is exact: it is computed over per-key counts, whose distinct
    values are few, so its buffer stays small however many keys there are.
    """
    per_key = raw.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    median = per_key.agg(F.percentile(F.col("row_count"), 0.5).alias("median_count"))
    top_keys = per_key.orderBy(F.col("row_count").desc(), F.col(key).asc()).limit(top)
    return (
        top_keys.crossJoin(median)
        .select(
            key,
            "row_count",
            F.col("median_count").cast("double").alias("median_count"),
            (F.col("row_count") / F.col("median_count")).alias("skew_ratio"),
        )
        .orderBy(F.col("row_count").desc(), F.col(key).asc())
    )


def reconcile_run(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows one run brought and rows in the whole target afterwards."""
    return source.agg(F.count(F.lit(1)).alias("source_count")).crossJoin(
        target.agg(F.count(F.lit(1)).alias("target_total_count"))
    )


def reconciliation_alerts(
    raw: DataFrame,
    as_of: dt.date | str | None = None,
    gap_threshold: float = 0.10,
    rejection_threshold: float = 0.05,
    key: str = "party_key",
) -> DataFrame:
    """Flags: empty curated output, more curated rows than raw keys, a
    source-to-curated gap above the threshold, a rejection rate above the
    threshold. One scan."""
    agg = raw.agg(
        F.count_distinct(F.col(key)).alias("keys"),
        F.count_if(_is_gold(as_of)).alias("gold"),
        F.count(F.lit(1)).alias("rows"),
    )
    keys = F.col("keys").cast("double")
    gold = F.col("gold").cast("double")
    rows = F.col("rows").cast("double")
    return agg.select(
        (F.col("gold") == 0).alias("curated_empty"),
        (F.col("gold") > F.col("keys")).alias("curated_exceeds_keys"),
        F.coalesce(F.when(F.col("keys") > 0, (keys - gold) / keys > F.lit(gap_threshold)), F.lit(False)).alias(
            "gap_alert"
        ),
        F.coalesce(F.when(F.col("rows") > 0, (rows - gold) / rows > F.lit(rejection_threshold)), F.lit(False)).alias(
            "rejection_alert"
        ),
    )


def layer_invariants(layers: dict[str, DataFrame]) -> DataFrame:
    """Count laws between built or written layers, each counted on its own."""
    counts = reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("n")).withColumn("layer", F.lit(name)) for name, rows in layers.items()])
    of = lambda name: F.sum(F.when(F.col("layer") == name, F.col("n")))
    enriched, valid = of("silver_customers_enriched"), of("silver_customers_valid")
    return counts.agg(
        (of("bronze_raw_customers") == enriched).alias("bronze_equals_enriched"),
        (valid + of("silver_customers_quarantine") == enriched).alias("split_complete"),
        (of("gold_customer_curated") <= valid).alias("gold_within_valid"),
    )


def audit_latest(curated: DataFrame, raw: DataFrame, key: str = "party_key",
                 time: str = "source_updated_at") -> DataFrame:
    """Current-state rows whose business time is not the raw feed's latest
    for their key (keys on one side only are absent)."""
    latest = (
        raw.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(time).alias("raw_latest_update"))
        .filter(F.col("raw_latest_update").isNotNull())
    )
    return (
        curated.select(key, F.col(time).alias("curated_source_updated_at"))
        .join(latest, key, "inner")
        .filter(~F.col("curated_source_updated_at").eqNullSafe(F.col("raw_latest_update")))
    )


def idempotency_diff(first: DataFrame, second: DataFrame) -> DataFrame:
    """Multiset difference of two runs in both directions, with ``side``;
    empty means the second run changed nothing."""
    cols = first.columns
    a = first.select(*cols)
    b = second.select(*cols)
    return a.exceptAll(b).select(F.lit("first_only").alias("side"), *cols).unionByName(
        b.exceptAll(a).select(F.lit("second_only").alias("side"), *cols)
    )


def late_arrival_report(raw: DataFrame, late_after_seconds: int = 24 * 3600) -> DataFrame:
    """Per business day: rows, late rows (arrival more than the limit after
    business time), early rows (arrival before it) and the largest lag."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("source_updated_at")
    both = raw.filter(F.col("ingested_at").isNotNull() & F.col("source_updated_at").isNotNull())
    return both.groupBy(F.to_date("source_updated_at").alias("update_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(lag > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
        F.count_if(lag < 0).alias("early_rows"),
        F.floor(F.max(lag) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    ).orderBy("update_date")


def run_coverage(runs: DataFrame, drops: DataFrame, environment: str = "prod") -> DataFrame:
    """Per run of an environment: whether its day has a drop and the rows it
    would load. Drops are counted per day first (one row per day), so the
    join is between two small tables."""
    per_day = drops.groupBy(F.col("drop_date").alias("run_date")).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        runs.filter(F.col("environment") == environment)
        .join(per_day, "run_date", "left")
        .select(
            "run_id",
            "run_date",
            "run_kind",
            F.col("_rows").isNotNull().alias("has_drop"),
            F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("drop_rows"),
            "requested_at",
        )
        .orderBy("requested_at", "run_id")
        .drop("requested_at")
    )


def snapshot_duplicate_clients(drops: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Clients appearing more than once in one day's drop, with the number of
    distinct versions among the copies; rows without a client id are
    reported per day as client NULL."""
    columns = list(columns) if columns is not None else [c for c in drops.columns if c != "drop_date"]
    agg = drops.groupBy("drop_date", "client_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*columns)).alias("distinct_versions"),
    )
    return agg.filter(F.col("client_id").isNull() | (F.col("copies") > 1)).orderBy("drop_date", "client_id")


def enrich_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    columns: Sequence[str],
    max_lookup_rows: int = 100_000,
) -> DataFrame:
    """Inner join to a small lookup table; unmatched rows are dropped.

    The lookup is broadcast only after its row count is checked against
    ``max_lookup_rows``; a larger one falls back to a shuffled join.
    """
    side = lookup.select(F.col(right_on).alias("__lookup_key"), *columns)
    if side.count() <= max_lookup_rows:
        side = F.broadcast(side)
    return rows.join(side, rows[left_on] == side["__lookup_key"], "inner").drop("__lookup_key")


def stale_versions(raw: DataFrame, current: DataFrame, key: str = "party_key",
                   time: str = "source_updated_at", arrival: str = "ingested_at") -> DataFrame:
    """Per arrival day: change rows, rows whose key is in the current-state
    table, and stale rows whose business time is older than the stored one
    (a newer-only load ignores them; a source-wins load would regress state).

    The current-state side has one row per key; the join relies on adaptive
    skew-join splitting for a hot key's partition of change rows.
    """
    stored = current.select(F.col(key).alias("_k"), F.col(time).alias("_stored"))
    joined = raw.join(stored, raw[key] == stored["_k"], "left")
    return joined.groupBy(F.to_date(arrival).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_k").isNotNull()).alias("known_key_rows"),
        F.count_if(F.col(time) < F.col("_stored")).alias("stale_rows"),
    ).orderBy("arrival_date")
