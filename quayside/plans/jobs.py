"""End-to-end batch jobs: curate, bulk ingest, daily ingest, backfill,
quality run, incremental curate, permissive CSV load and layered batch.

Jobs take DataFrames or paths and write to paths given by the caller;
intermediate results reused by several actions are checkpointed to the
shared checkpoint folder so that a lost executor never forces a rerun from
the raw input.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.ordering import CUSTOMER_VERSION_ORDER, VersionOrder
from quayside.operators import dedup, layers, reports, upsert, validation
from quayside.operators.expectations import customer_suite_rows
from quayside.plans.ingest import stamp_run_metadata
from quayside.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA, FEED_SCHEMA, SNAPSHOT_COLUMNS
from quayside.session import materialize, work_path
from quayside.sinks import writers
from quayside.sinks.state_table import StateTable
from quayside.sinks.storage import path_exists
from quayside.sources import feed
from quayside.sources.snapshots import scan_drops, scan_run_date

log = logging.getLogger(__name__)

# Most delivery files whose verdicts are broadcast to the line scan.
MAX_BROADCAST_FILES = 200_000

# Version order of client rows within one drop: latest source change first.
CLIENT_VERSION_ORDER = VersionOrder(
    newest_first=("updated_at",),
    ascending=("name", "country", "segment", "status", "balance"),
)


def curate_latest(spark: SparkSession, raw: DataFrame, target: StateTable) -> DataFrame:
    """Raw change feed to current-state table (source wins on matched keys).

    Rows without a key are not state and are left out. The job fails before
    writing when nothing remains; the target is created when missing. Rerunning
    it leaves the target unchanged.
    """
    source = materialize(dedup.current_state(raw), "curate-source")
    validation.require_non_empty(source, "current state")
    target.merge(source)
    return target.read()


@dataclass
class BulkLoad:
    loaded: DataFrame
    verdicts: DataFrame
    rejected_files: DataFrame


def bulk_ingest(
    spark: SparkSession,
    lines: DataFrame,
    raw_path: str,
    load_id: str,
    num_files: int | None = None,
) -> BulkLoad:
    """Load CSV deliveries against the declared schema into the raw table.

    Each delivery file is a unit: one malformed record rejects the whole
    file. Accepted records are appended as evenly filled files (``num_files``,
    or as many as their size asks for) under the load id, so a rerun replaces
    rather than duplicates. The names of rejected files are returned as a table,
    only their number is logged. Fails when nothing loads.
    """
    parsed = feed.parse_lines(lines, FEED_SCHEMA)
    verdicts = materialize(feed.file_verdicts(parsed), "feed-verdicts")
    accepted = verdicts.filter(F.col("accepted")).select("file_name")
    if verdicts.count() <= MAX_BROADCAST_FILES:
        accepted = F.broadcast(accepted)
    rejected = verdicts.filter(~F.col("accepted")).select("file_name")
    if n_rejected := rejected.count():
        log.warning("%d deliveries rejected: malformed records", n_rejected)
    rows = parsed.join(accepted, "file_name", "left_semi").select(
        *FEED_SCHEMA.fieldNames(), "file_name", "line_no"
    )
    rows = materialize(rows, "feed-rows")
    validation.require_non_empty(rows, "bulk load")
    writers.append_balanced(rows, raw_path, load_id, num_files)
    loaded = spark.read.parquet(raw_path).filter(F.col("load_id") == load_id).drop("load_id")
    return BulkLoad(loaded, verdicts, rejected)


def csv_quarantine_load(
    spark: SparkSession, lines: DataFrame, raw_path: str, quarantine_path: str, load_id: str
) -> DataFrame:
    """Permissive load: good lines of every file to the raw table, malformed
    lines with their reason to quarantine; no line goes to both."""
    parsed = materialize(feed.parse_lines(lines, FEED_SCHEMA), "feed-parsed")
    good = parsed.filter(F.col("reason").isNull()).select(*FEED_SCHEMA.fieldNames(), "file_name", "line_no")
    bad = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    writers.append_balanced(good, raw_path, load_id)
    writers.append_balanced(bad, quarantine_path, load_id)
    stored = spark.read.schema(bad.schema.add("load_id", "string")).parquet(quarantine_path)
    return stored.filter(F.col("load_id") == load_id).drop("load_id")


@dataclass
class DailyRun:
    target: DataFrame | None
    source_count: int
    target_total_count: int


def reduce_drop(drop: DataFrame, order: VersionOrder = CLIENT_VERSION_ORDER) -> DataFrame:
    """One row per client of a drop: rows without a client id are refused and
    the latest-updated version of a repeated client kept."""
    return dedup.latest_per_key(drop.filter(F.col("client_id").isNotNull()), ["client_id"], order)


def daily_ingest(
    spark: SparkSession,
    drops_root: str,
    target_path: str,
    run_date: dt.date,
    run_id: str,
    ingestion_ts: str,
) -> DailyRun:
    """Load one day's drop into the date-partitioned snapshot table.

    Reads only the run date's folder; a missing folder ends the run
    successfully with nothing written. A first load writes the stamped drop as
    it is, partitioned by ``ingestion_date``; later loads upsert the reduced
    drop on ``(client_id, ingestion_date)``. Reports source and target counts,
    also of a day without a drop.
    """
    drop = scan_run_date(spark, drops_root, run_date)
    if drop is None:
        log.info("no drop for %s: nothing to do", run_date)
        held = spark.read.parquet(target_path).count() if path_exists(spark, target_path) else 0
        return DailyRun(None, 0, held)
    stamped = stamp_run_metadata(drop.select(*SNAPSHOT_COLUMNS), run_date, run_id, ingestion_ts)
    if not path_exists(spark, target_path):
        writers.write_partitioned(stamped, target_path, "ingestion_date")
        source = stamped
    else:
        source = stamp_run_metadata(reduce_drop(drop.select(*SNAPSHOT_COLUMNS)), run_date, run_id, ingestion_ts)
        upsert.upsert_partition(spark, source, target_path, ["client_id"], "ingestion_date")
    target = writers.read_partitioned(spark, target_path, stamped.schema)
    counts = reports.reconcile_run(source, target).first()
    return DailyRun(target, int(counts["source_count"]), int(counts["target_total_count"]))


@dataclass
class Backfill:
    target: DataFrame
    per_run: DataFrame


def backfill(
    spark: SparkSession,
    runs: DataFrame,
    drops_root: str,
    target_path: str,
    environment: str = "prod",
) -> Backfill:
    """Replay the daily job over every run of an environment in request order.

    Each run upserts its day's reduced drop on ``(client_id, ingestion_date)``
    stamped with its own run id and time, so after all runs a day holds its
    reduced drop stamped by the last run of that day. The replay is computed
    set-wise: one partition-pruned scan of all run dates, one reduction per
    day, and one dynamic-partition upsert of the touched days; other days are
    untouched. The per-run report gives each run's source rows and the target
    size after it.
    """
    chosen = runs.filter(F.col("environment") == environment).select(
        "run_id", "run_date", "requested_at",
        F.date_format("requested_at", "yyyy-MM-dd'T'HH:mm:ss").alias("ingestion_ts"),
    )
    chosen = materialize(chosen, "backfill-runs")
    days = [r["run_date"] for r in chosen.select("run_date").distinct().collect()]
    drops = scan_drops(spark, drops_root, days)
    reduced = dedup.latest_per_key(
        drops.filter(F.col("client_id").isNotNull()), ["drop_date", "client_id"], CLIENT_VERSION_ORDER
    )
    last_run = dedup.latest_per_key(
        chosen, ["run_date"], VersionOrder(newest_first=("requested_at",), ascending=("run_id",))
    )
    stamped = reduced.join(
        F.broadcast(last_run.select(F.col("run_date").alias("drop_date"), "run_id", "ingestion_ts")),
        "drop_date",
    ).select(
        *SNAPSHOT_COLUMNS,
        F.date_format("drop_date", "yyyy-MM-dd").alias("ingestion_date"),
        "ingestion_ts",
        "run_id",
    )
    stamped = materialize(stamped, "backfill-rows")
    held = _rows_by_day(writers.read_partitioned(spark, target_path, stamped.schema), "held") if path_exists(
        spark, target_path) else spark.createDataFrame([], "day string, held long")
    held = materialize(held, "backfill-held")  # a row per day, before the table changes
    upsert.upsert_partition(spark, stamped, target_path, ["client_id"], "ingestion_date")
    target = writers.read_partitioned(spark, target_path, stamped.schema)

    per_day = _rows_by_day(stamped, "rows").join(_rows_by_day(target, "after"), "day").join(held, "day", "left").withColumn(
        "added", F.col("after") - F.coalesce("held", F.lit(0)))
    before = held.agg(F.coalesce(F.sum("held"), F.lit(0)).alias("before"))  # one row
    order = Window.orderBy("requested_at", "run_id")
    first_of_day = F.row_number().over(Window.partitionBy("run_date").orderBy("requested_at", "run_id")) == 1
    per_run = (
        chosen.join(per_day, F.date_format("run_date", "yyyy-MM-dd") == F.col("day"), "left")
        .withColumn("source_count", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
        .withColumn("_new", F.when(first_of_day, F.coalesce("added", F.lit(0))).otherwise(F.lit(0)))
        .crossJoin(F.broadcast(before))
        .withColumn("target_total_count", F.col("before") + F.sum("_new").over(
            order.rowsBetween(Window.unboundedPreceding, 0)))
        .select("run_id", "run_date", "source_count", "target_total_count")
    )
    return Backfill(target, per_run)


def reconciled_runs(
    spark: SparkSession,
    runs: DataFrame,
    drops_root: str,
    published_path: str,
    log_path: str,
    environment: str = "prod",
    max_missing: float = 0.01,
) -> DataFrame:
    """Stage the drop of every run, compare it with its source, and publish
    only what reconciles. Returns the run log, which is also written.

    A run is ``no_data`` without a drop, ``failed`` when nothing was staged or
    more than ``max_missing`` of the source rows are absent from it, else
    ``published``. Runs of one day stage the same rows, so all days are staged
    and counted at once, from the files as written. Published days are merged
    into the table on ``(client_id, ingestion_date)``; a failed run leaves it
    as it is. ``target_total_count`` is the table's size after the run, in
    order of request: a day adds its new rows with its first published run.
    """
    chosen = materialize(runs.where(F.col("environment") == environment).select(
        "run_id", "run_date", "requested_at", F.date_format("run_date", "yyyy-MM-dd").alias("day")), "runs")
    days = [r["run_date"] for r in chosen.select("run_date").distinct().collect()]  # a value per day
    drops = scan_drops(spark, drops_root, days).withColumn("ingestion_date", F.date_format("drop_date", "yyyy-MM-dd"))
    reduced = dedup.latest_per_key(drops.where("client_id is not null"), ["ingestion_date", "client_id"], CLIENT_VERSION_ORDER)
    stage = work_path(spark, "staged-runs")
    staged_rows = reduced.select(*SNAPSHOT_COLUMNS, "ingestion_date")
    writers.write_partitioned(staged_rows, stage)
    staged = writers.read_partitioned(spark, stage, staged_rows.schema)

    status = F.when(F.coalesce("source_count", F.lit(0)) == 0, "no_data").when(
        (F.coalesce("staged_count", F.lit(0)) == 0)
        | (F.col("source_count") - F.col("staged_count") > F.lit(max_missing) * F.col("source_count")), "failed").otherwise("published")
    audit = materialize(_rows_by_day(drops, "source_count").join(_rows_by_day(staged, "staged_count"), "day", "left").withColumn(
        "status", status), "audit")
    good = F.broadcast(audit.where("status = 'published'").select(F.col("day").alias("ingestion_date")))  # a row per day
    held = (writers.read_partitioned(spark, published_path, staged_rows.schema) if path_exists(spark, published_path)
            else spark.createDataFrame([], staged_rows.schema))
    before = materialize(_rows_by_day(held, "held"), "held")
    publish = staged.join(good, "ingestion_date", "left_semi").select(*staged_rows.columns)
    if not publish.isEmpty():
        upsert.upsert_partition(spark, publish, published_path)
    after = (_rows_by_day(writers.read_partitioned(spark, published_path, staged_rows.schema), "rows") if path_exists(
        spark, published_path) else before.withColumnRenamed("held", "rows"))

    added = after.join(before, "day", "left").select("day", (F.col("rows") - F.coalesce("held", F.lit(0))).alias("added"))
    total = before.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    first = F.row_number().over(Window.partitionBy("day").orderBy("requested_at", "run_id")) == 1
    order = Window.orderBy("requested_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)  # a row per run
    log_rows = (
        chosen.join(audit, "day", "left").join(added, "day", "left")
        .withColumn("status", F.coalesce("status", F.lit("no_data")))
        .withColumn("new", F.when(first & (F.col("status") == "published"), F.coalesce("added", F.lit(0))).otherwise(0))
        .select("run_id", "run_date", "status", F.coalesce("source_count", F.lit(0)).alias("source_count"),
                F.coalesce("staged_count", F.lit(0)).alias("staged_count"),
                (F.lit(total) + F.sum("new").over(order)).alias("target_total_count"))
    )
    log_rows.write.mode("overwrite").parquet(log_path)
    return spark.read.parquet(log_path)


def _rows_by_day(snapshots: DataFrame, name: str) -> DataFrame:
    return snapshots.groupBy(F.col("ingestion_date").alias("day")).agg(F.count(F.lit(1)).alias(name))


def quality_run(
    spark: SparkSession,
    changes: DataFrame,
    out_root: str,
    as_of: dt.date,
    checked_at: dt.datetime,
) -> DataFrame:
    """Quality stages in order, stopping at the first failing one:
    schema pre-flight, expectation gate, layers, reconciliation.

    Returns one row per stage that ran: ``stage, passed, detail``.
    """
    stages: list[tuple[str, bool, str]] = []
    want = {f.name: f.dataType for f in CHANGE_SCHEMA.fields}
    have = {f.name: f.dataType for f in changes.schema.fields}
    problems = [
        f"{name} missing" if name not in have else f"{name} is {have[name].simpleString()}"
        for name, t in want.items()
        if have.get(name) != t
    ]
    stages.append(("preflight_schema", not problems, "; ".join(problems) or "all columns present"))
    if not problems:
        suite = customer_suite_rows(changes, as_of).collect()  # six aggregate rows
        failed = [f"{r['expectation']}({r['column']}): {r['unexpected_count']}" for r in suite if not r["success"]]
        stages.append(("expectation_gate", not failed, "; ".join(failed) or "all expectations met"))
        if not failed:
            built = write_layers(spark, changes, out_root, as_of, checked_at)
            stages.append(("layers", True, ", ".join(built)))
            stages.append(reconcile_layers(spark, changes, out_root))
    return spark.createDataFrame(stages, "stage string, passed boolean, detail string")


def reconcile_layers(spark: SparkSession, changes: DataFrame, out_root: str) -> tuple[str, bool, str]:
    """Reconciliation stage: the written layers hold every input row and keep
    the count laws between them."""
    written = {name: spark.read.parquet(f"{out_root.rstrip('/')}/{name}") for name in reports.LAYER_ORDER}
    laws = reports.layer_invariants(written).first().asDict()
    laws["nothing_lost"] = changes.count() == written["bronze_raw_customers"].count()
    broken = [name for name, holds in laws.items() if not holds]
    return "reconciliation", not broken, "; ".join(broken) or "all layers agree"


def write_layers(
    spark: SparkSession,
    bronze: DataFrame,
    out_root: str,
    as_of: dt.date,
    checked_at: dt.datetime,
) -> list[str]:
    """Write the five layers under ``out_root``.

    Enriched rows are computed once and written; quarantine, valid and gold
    are then derived from the written enriched table, so the rules run once
    and each layer is a plain filter or projection of stored data.
    """
    root = out_root.rstrip("/")
    bronze.write.mode("overwrite").parquet(f"{root}/bronze_raw_customers")
    layers.tag_violations(spark.read.parquet(f"{root}/bronze_raw_customers"), as_of, checked_at).write.mode(
        "overwrite"
    ).parquet(f"{root}/silver_customers_enriched")
    enriched = spark.read.parquet(f"{root}/silver_customers_enriched")
    layers.route_quarantine(enriched).write.mode("overwrite").parquet(f"{root}/silver_customers_quarantine")
    valid = layers.route_valid(enriched)
    valid.write.mode("overwrite").parquet(f"{root}/silver_customers_valid")
    layers.project_curated(spark.read.parquet(f"{root}/silver_customers_valid")).write.mode("overwrite").parquet(
        f"{root}/gold_customer_curated"
    )
    return list(reports.LAYER_ORDER)


def layered_batch(
    spark: SparkSession, changes: DataFrame, out_root: str, as_of: dt.date, checked_at: dt.datetime
) -> DataFrame:
    """Build the five layers from a change batch; returns the enriched layer."""
    write_layers(spark, changes, out_root, as_of, checked_at)
    return spark.read.parquet(f"{out_root.rstrip('/')}/silver_customers_enriched")


def incremental_curate(
    spark: SparkSession,
    changes: DataFrame,
    target: StateTable,
    batch_day: str = "ingested_at",
) -> DataFrame:
    """Load the change feed into the current-state table in daily arrival
    batches, where only a later version replaces stored state.

    Each arrival day is one batch: its first row per key is taken within the
    day (one window over ``(key, day)``), then the batches are merged into the
    table keeping, per key, the first in version order among the stored row
    and the batch winners. Because "keep the earlier in version order" is
    associative and commutative, merging all pending daily batches in one pass
    gives exactly the table that loading them one day at a time, in any order
    or twice, would give.
    """
    rows = changes.filter(F.col("party_key").isNotNull() & F.col(batch_day).isNotNull())
    rows = rows.withColumn("_batch", F.to_date(F.col(batch_day)))
    per_batch = dedup.latest_per_key(rows, ["party_key", "_batch"], CUSTOMER_VERSION_ORDER).drop("_batch")
    winners = materialize(dedup.latest_per_key(per_batch, ["party_key"]).select(*CHANGE_COLUMNS), "batch-winners")
    target.merge(winners, newer_only=True)
    return target.read()


@dataclass
class BackedOut:
    restored: DataFrame
    removed: DataFrame


def back_out_load(target: StateTable, history: DataFrame, is_bad: Column) -> BackedOut:
    """Give every customer the state it would have without a bad load.

    ``history`` has all rows that the table was built from and ``is_bad``
    tells those of the bad load. Only keys that the bad load touched are
    computed anew; a key whose stored row did not come from it keeps that row,
    and one known from bad rows only goes. Returns the rows that were
    ``restored`` and the keys ``removed``; a second run changes nothing.
    """
    bad = F.coalesce(is_bad, F.lit(False))
    keyed = history.where("party_key is not null")
    touched = materialize(keyed.where(bad).select("party_key").distinct(), "touched")
    if touched.count() <= upsert.BROADCAST_MAX_KEYS:
        touched = F.broadcast(touched)
    good = dedup.latest_per_key(keyed.where(~bad).join(touched, "party_key", "left_semi")).select(*CHANGE_COLUMNS)
    stored = target.read().join(touched, "party_key", "left_semi").select(*CHANGE_COLUMNS)
    # both have a row per key, so what is not stored as it should be is to be restored
    restored = materialize(good.exceptAll(stored), "restored")
    removed = materialize(stored.join(good, "party_key", "left_anti").select("party_key"), "removed")
    target.merge(restored)
    target.remove(removed)
    return BackedOut(restored, removed)
