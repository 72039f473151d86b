"""Duplicate, reconciliation, arrival and skew reports over the raw feed and
the snapshot drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import layers, reports, sketches
from quayside.plans.quality import AS_OF
from quayside.plans.sql_snippets import half_up_pct_sql, utc_day_sql, violated_sql
from quayside.sources.tables import read_named

_AS_OF_SQL = AS_OF.isoformat()


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "party_changes")


def duplicate_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_details(_changes(spark, tables_dir))


DUPLICATE_DETAILS_SQL = """
SELECT p.party_key, s.record_count, s.distinct_timestamps, s.earliest_update, s.latest_update,
       p.name, p.country, p.source_updated_at, p.ingested_at, p.is_deleted
FROM party_changes p
JOIN (SELECT party_key, count(*) AS record_count, count(DISTINCT source_updated_at) AS distinct_timestamps,
             min(source_updated_at) AS earliest_update, max(source_updated_at) AS latest_update
      FROM party_changes WHERE party_key IS NOT NULL GROUP BY party_key HAVING count(*) > 1) s
  ON p.party_key = s.party_key
"""


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys in the gold layer (gold projects, it does not dedupe)."""
    return reports.duplicate_keys(layers.gold_rows(_changes(spark, tables_dir), AS_OF))


DUPLICATE_KEYS_SQL = f"""
SELECT party_key, count(*) AS duplicate_count FROM party_changes
WHERE NOT {violated_sql(_AS_OF_SQL)} GROUP BY party_key HAVING count(*) > 1
"""


def duplicate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_histogram(_changes(spark, tables_dir))


DUPLICATE_HISTOGRAM_SQL = """
SELECT c AS records_per_key, count(*) AS num_keys, c * count(*) AS total_records
FROM (SELECT party_key, count(*) AS c FROM party_changes GROUP BY party_key) GROUP BY c
"""


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reconcile_counts(_changes(spark, tables_dir), AS_OF)


RECONCILE_COUNTS_SQL = f"""
SELECT n AS raw_total_records, k AS raw_distinct_keys, g AS curated_total_records,
       k - g AS missing_keys, {half_up_pct_sql('g', 'k')} AS coverage_pct
FROM (SELECT count(*) AS n, count(DISTINCT party_key) AS k,
        count(*) FILTER (WHERE NOT {violated_sql(_AS_OF_SQL)}) AS g FROM party_changes)
"""


def reconcile_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reconcile_by_date(_changes(spark, tables_dir), AS_OF)


RECONCILE_BY_DATE_SQL = f"""
SELECT d AS update_date, k AS raw_distinct_keys, n AS raw_total_records,
       CASE WHEN g > 0 THEN g END AS curated_count, k - g AS delta
FROM (SELECT {utc_day_sql('source_updated_at')} AS d, count(DISTINCT party_key) AS k, count(*) AS n,
        count(*) FILTER (WHERE NOT {violated_sql(_AS_OF_SQL)}) AS g FROM party_changes GROUP BY 1)
"""


def key_skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.key_skew_profile(_changes(spark, tables_dir))


KEY_SKEW_PROFILE_SQL = """
WITH c AS (SELECT party_key, count(*) AS row_count FROM party_changes
           WHERE party_key IS NOT NULL GROUP BY party_key),
m AS (SELECT median(row_count) AS median_count FROM c)
SELECT party_key, row_count, CAST(median_count AS DOUBLE) AS median_count,
       row_count / median_count AS skew_ratio
FROM c, m ORDER BY row_count DESC, party_key LIMIT 20
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrival_report(_changes(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {utc_day_sql('source_updated_at')} AS update_date, count(*) AS row_count,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(source_updated_at) > 86400000000) AS late_rows,
  count(*) FILTER (WHERE ingested_at < source_updated_at) AS early_rows,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(source_updated_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM party_changes WHERE ingested_at IS NOT NULL AND source_updated_at IS NOT NULL GROUP BY 1
"""


def approx_distinct_keys_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_keys_by_day(_changes(spark, tables_dir))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.arrival_lag_quantiles(_changes(spark, tables_dir))


def heavy_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_keys(_changes(spark, tables_dir), share=0.01)


def run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_coverage(
        read_named(spark, tables_dir, "ingest_runs"), read_named(spark, tables_dir, "snapshot_drops")
    )


RUN_COVERAGE_SQL = """
SELECT r.run_id, r.run_date, r.run_kind, d.n IS NOT NULL AS has_drop, coalesce(d.n, 0) AS drop_rows
FROM ingest_runs r LEFT JOIN (SELECT drop_date, count(*) AS n FROM snapshot_drops GROUP BY 1) d
  ON d.drop_date = r.run_date
WHERE r.environment = 'prod'
"""


def snapshot_duplicate_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.snapshot_duplicate_clients(read_named(spark, tables_dir, "snapshot_drops"))


SNAPSHOT_DUPLICATE_CLIENTS_SQL = """
SELECT drop_date, client_id, count(*) AS copies,
       count(DISTINCT (client_id, name, country, segment, status, balance, updated_at)) AS distinct_versions
FROM snapshot_drops GROUP BY drop_date, client_id
HAVING client_id IS NULL OR count(*) > 1
"""
