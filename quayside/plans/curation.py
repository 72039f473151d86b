"""Current-state queries over the raw change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import dedup, reports, upsert
from quayside.plans.sql_snippets import CHANGE_COLUMNS_SQL, VERSION_ORDER_SQL
from quayside.sources.tables import read_named

HOT_KEYS = ["1000000007"]
LOOKUP_KEY = "1000000007"


def latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each key of the raw feed, soft deletes kept."""
    return dedup.latest_per_key(read_named(spark, tables_dir, "party_changes"))


def latest_versions_salted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version per key in two passes over 10 salted sub-groups."""
    return dedup.latest_per_key_salted(read_named(spark, tables_dir, "party_changes"), buckets=10)


def latest_versions_hot_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version per key with the known hot key handled apart."""
    return dedup.latest_per_key_hot_split(read_named(spark, tables_dir, "party_changes"), HOT_KEYS)


LATEST_VERSIONS_SQL = f"""
SELECT {CHANGE_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY party_key ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM party_changes)
WHERE rn = 1
"""


def soft_deleted_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose current state is a soft delete."""
    current = dedup.current_state(read_named(spark, tables_dir, "party_changes"))
    return dedup.soft_deleted(current).select("party_key", "source_updated_at", "ingested_at")


SOFT_DELETED_PARTIES_SQL = f"""
SELECT party_key, source_updated_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY party_key ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM party_changes WHERE party_key IS NOT NULL)
WHERE rn = 1 AND is_deleted
"""


def lookup_party(spark: SparkSession, tables_dir: str, key: str = LOOKUP_KEY) -> DataFrame:
    """Current state of one key."""
    return dedup.lookup_key(read_named(spark, tables_dir, "party_changes"), key)


LOOKUP_PARTY_SQL = f"""
SELECT {CHANGE_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY party_key ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM party_changes WHERE party_key = '{LOOKUP_KEY}')
WHERE rn = 1
"""


def audit_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state rows whose business time is not the raw latest."""
    return reports.audit_latest(
        read_named(spark, tables_dir, "curated_parties"), read_named(spark, tables_dir, "party_changes")
    )


AUDIT_LATEST_SQL = """
SELECT c.party_key, c.source_updated_at AS curated_source_updated_at, r.raw_latest_update
FROM curated_parties c
JOIN (SELECT party_key, max(source_updated_at) AS raw_latest_update
      FROM party_changes WHERE party_key IS NOT NULL GROUP BY party_key) r
  ON c.party_key = r.party_key
WHERE r.raw_latest_update IS NOT NULL
  AND c.source_updated_at IS DISTINCT FROM r.raw_latest_update
"""


def upsert_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What upserting the feed's current state would do to the target."""
    source = dedup.current_state(read_named(spark, tables_dir, "party_changes"))
    return upsert.upsert_metrics(source, read_named(spark, tables_dir, "curated_parties"))


UPSERT_METRICS_SQL = f"""
WITH s AS (
  SELECT {CHANGE_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY party_key ORDER BY {VERSION_ORDER_SQL}) AS rn
    FROM party_changes WHERE party_key IS NOT NULL) WHERE rn = 1)
SELECT
  count(*) FILTER (WHERE t.party_key IS NULL) AS inserted_count,
  count(*) FILTER (WHERE t.party_key IS NOT NULL AND s.party_key IS NOT NULL AND
    (s.source_updated_at IS DISTINCT FROM t.source_updated_at OR s.name IS DISTINCT FROM t.name
     OR s.dob IS DISTINCT FROM t.dob OR s.country IS DISTINCT FROM t.country
     OR s.is_deleted IS DISTINCT FROM t.is_deleted OR s.ingested_at IS DISTINCT FROM t.ingested_at))
    AS updated_count,
  count(*) FILTER (WHERE t.party_key IS NOT NULL AND s.party_key IS NOT NULL AND NOT
    (s.source_updated_at IS DISTINCT FROM t.source_updated_at OR s.name IS DISTINCT FROM t.name
     OR s.dob IS DISTINCT FROM t.dob OR s.country IS DISTINCT FROM t.country
     OR s.is_deleted IS DISTINCT FROM t.is_deleted OR s.ingested_at IS DISTINCT FROM t.ingested_at))
    AS unchanged_count,
  count(*) FILTER (WHERE s.party_key IS NULL) AS untouched_count
FROM s FULL OUTER JOIN curated_parties t ON s.party_key = t.party_key
"""


def enrich_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows with country name and region; unmatched rows dropped."""
    return reports.enrich_lookup(
        read_named(spark, tables_dir, "party_changes"),
        read_named(spark, tables_dir, "country_ref"),
        left_on="country",
        right_on="country_code",
        columns=["country_name", "region"],
    )


ENRICH_COUNTRY_SQL = f"""
SELECT {', '.join('p.' + c for c in CHANGE_COLUMNS_SQL.split(', '))}, r.country_name, r.region
FROM party_changes p JOIN country_ref r ON p.country = r.country_code
"""


def idempotency_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored table against the table after one curate run, both ways."""
    first = read_named(spark, tables_dir, "curated_parties")
    source = dedup.current_state(read_named(spark, tables_dir, "party_changes"))
    second = upsert.merge_frames(first, source, ["party_key"])
    return reports.idempotency_diff(first, second)


def stale_versions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, change rows older than the stored current state."""
    return reports.stale_versions(
        read_named(spark, tables_dir, "party_changes"), read_named(spark, tables_dir, "curated_parties")
    )


STALE_VERSIONS_SQL = """
SELECT CAST(timezone('UTC', p.ingested_at) AS DATE) AS arrival_date, count(*) AS row_count,
       count(c.party_key) AS known_key_rows,
       count(*) FILTER (WHERE p.source_updated_at < c.source_updated_at) AS stale_rows
FROM party_changes p LEFT JOIN curated_parties c ON p.party_key = c.party_key
GROUP BY 1
"""
