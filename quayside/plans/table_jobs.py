"""Jobs over the named tables that write their results to new tables below
the session's checkpoint folder and return what they wrote, read back."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import jobs
from quayside.plans.quality import AS_OF, CHECK_TIME
from quayside.schemas import CHANGE_COLUMNS, SNAPSHOT_COLUMNS
from quayside.session import work_path
from quayside.sinks import maintenance, writers
from quayside.sources.tables import read_named


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "party_changes")


def overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table from the stored current state, then replace its whole
    content with the change feed."""
    path = work_path(spark, "overwrite")
    writers.overwrite_table(read_named(spark, tables_dir, "curated_parties"), path)
    writers.overwrite_table(_changes(spark, tables_dir), path)
    return spark.read.parquet(path)


def append_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed as load 'load-1' in 8 even files, twice; the rerun
    replaces the first write."""
    path = work_path(spark, "raw-balanced")
    for _ in range(2):
        writers.append_balanced(_changes(spark, tables_dir), path, "load-1", 8)
    return spark.read.parquet(path).select(*CHANGE_COLUMNS)


def append_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed as one load in 16 files with every key in one file."""
    path = work_path(spark, "raw-by-key")
    writers.append_by_key(_changes(spark, tables_dir), path, "load-1", 16, ["party_key"])
    return spark.read.parquet(path).select(*CHANGE_COLUMNS)


def append_coalesced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed as one load in at most 4 files without a shuffle."""
    path = work_path(spark, "raw-coalesced")
    writers.append_coalesced(_changes(spark, tables_dir), path, "load-1", 4)
    return spark.read.parquet(path).select(*CHANGE_COLUMNS)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the snapshot table, one folder per ingestion date."""
    path = work_path(spark, "snapshots")
    drops = read_named(spark, tables_dir, "snapshot_drops")
    stamped = drops.select(*SNAPSHOT_COLUMNS, F.date_format("drop_date", "yyyy-MM-dd").alias("ingestion_date"))
    writers.write_partitioned(stamped, path, "ingestion_date")
    return writers.read_partitioned(spark, path, stamped.schema)


def write_target_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed aiming at about 128 MB per file."""
    path = work_path(spark, "raw-sized")
    writers.write_target_size(_changes(spark, tables_dir), path)
    return spark.read.parquet(path)


def cluster_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the feed in 8 files with non-overlapping key ranges."""
    path = work_path(spark, "raw-clustered")
    maintenance.cluster_by_key(_changes(spark, tables_dir), path, "party_key", 8)
    return spark.read.parquet(path)


def layered_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five quality layers from the feed; returns the enriched layer."""
    return jobs.layered_batch(spark, _changes(spark, tables_dir), work_path(spark, "layers"), AS_OF, CHECK_TIME)


def quality_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality stages on the feed, stopping at the first failing stage."""
    return jobs.quality_run(spark, _changes(spark, tables_dir), work_path(spark, "quality"), AS_OF, CHECK_TIME)


def bulk_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict per-delivery load of the CSV lines into a raw table."""
    load = jobs.bulk_ingest(
        spark, read_named(spark, tables_dir, "party_feed_lines"), work_path(spark, "raw-bulk"), "bulk-1"
    )
    return load.loaded


def csv_quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permissive load of the CSV lines; returns the quarantine."""
    return jobs.csv_quarantine_load(
        spark,
        read_named(spark, tables_dir, "party_feed_lines"),
        work_path(spark, "raw-permissive"),
        work_path(spark, "feed-quarantine"),
        "load-1",
    )


def expect_fail_write(spark: SparkSession, tables_dir: str, day_col: str = "ingested_at") -> DataFrame:
    """Write the arrival batches that have no NULL business time; a failing
    batch writes nothing. Returns the per-batch report."""
    from quayside.operators import expectations as ex
    from quayside.operators.validation import arrival_day

    changes = _changes(spark, tables_dir)
    rule = ("source_updated_at_not_null", F.col("source_updated_at").isNotNull())
    report = ex.expect_fail_by_batch(changes, rule, arrival_day(day_col))
    # One row per arrival day: a calendar-bounded table, safe to broadcast.
    passing = F.broadcast(report.filter("written").select(F.col("day").alias("_ok_day")))
    out = work_path(spark, "accepted-batches")
    batches = changes.withColumn("day", arrival_day(day_col))
    (
        batches.join(passing, batches["day"].eqNullSafe(passing["_ok_day"]), "left_semi")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(out)
    )
    return report




# Reference SQL: every rewrite of the feed keeps exactly its rows.
SAME_ROWS_SQL = (
    "SELECT party_key, source_updated_at, name, dob, country, is_deleted, ingested_at FROM party_changes"
)

WRITE_PARTITIONED_SQL = """
SELECT client_id, name, country, segment, status, balance, updated_at,
       strftime(drop_date, '%Y-%m-%d') AS ingestion_date
FROM snapshot_drops
"""
