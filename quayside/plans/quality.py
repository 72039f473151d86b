"""Quality layers, validation and expectations over the raw change feed.

``AS_OF`` is the date treated as today and ``CHECK_TIME`` the time stamped
on enriched rows; both are fixed so that reruns give identical results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.rules import customer_drop_rules, customer_expectations
from quayside.operators import expectations as ex
from quayside.operators import layers, reports, validation
from quayside.plans.sql_snippets import (
    CHANGE_COLUMNS_SQL,
    DOB_DATE_SQL,
    half_up_pct_sql,
    reasons_sql,
    utc_day_sql,
    violated_sql,
)
from quayside.session import work_path
from quayside.sinks import writers
from quayside.sources.tables import read_named

AS_OF = dt.date(2024, 4, 1)
CHECK_TIME = dt.datetime(2024, 4, 1, 0, 0, 0)
# Rows whose arrival time is unknown are checked by the run after the span.
UNKNOWN_ARRIVAL_CHECK = dt.datetime(2024, 4, 15, 0, 0, 0)
# Quarantine reasons in rule order (see quayside.functions.rules).
REASONS = [
    "party_key_null",
    "invalid_country",
    "source_updated_at_null",
    "ingested_at_null",
    "dob_invalid_or_future",
    "name_null",
]
_AS_OF_SQL = AS_OF.isoformat()


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "party_changes")


def _written(layer: DataFrame, name: str) -> DataFrame:
    """Write a layer as a table and return its stored rows."""
    path = work_path(layer.sparkSession, name)
    writers.overwrite_table(layer, path)
    return layer.sparkSession.read.schema(layer.schema).parquet(path)


def daily_check_clock(arrival: str = "ingested_at", unknown_at: dt.datetime = UNKNOWN_ARRIVAL_CHECK) -> Column:
    """Check time of a row under daily runs: the run after its arrival day
    starts at the next UTC midnight; rows without an arrival time wait for
    ``unknown_at``."""
    next_midnight = F.date_add(F.to_date(F.col(arrival)), 1).cast("timestamp")
    return F.coalesce(next_midnight, F.lit(unknown_at).cast("timestamp"))


def parse_date_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.parse_date_safe(_changes(spark, tables_dir))


PARSE_DATE_SAFE_SQL = f"SELECT {CHANGE_COLUMNS_SQL}, {DOB_DATE_SQL} AS dob_date FROM party_changes"


def tag_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.tag_violations(_changes(spark, tables_dir), AS_OF, CHECK_TIME)


TAG_VIOLATIONS_SQL = f"""
SELECT {CHANGE_COLUMNS_SQL}, {DOB_DATE_SQL} AS dob_date, {reasons_sql(_AS_OF_SQL)} AS dq_reasons,
       len({reasons_sql(_AS_OF_SQL)}) > 0 AS is_quarantined,
       TIMESTAMP '2024-04-01 00:00:00' AS dq_checked_at
FROM party_changes
"""


def route_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table; returns its rows with their reasons."""
    tagged = layers.tag_violations(_changes(spark, tables_dir), AS_OF, CHECK_TIME)
    return _written(layers.route_quarantine(tagged), "quarantine")


ROUTE_QUARANTINE_SQL = f"""
SELECT {CHANGE_COLUMNS_SQL}, {reasons_sql(_AS_OF_SQL)} AS dq_reasons, TRUE AS is_quarantined,
       TIMESTAMP '2024-04-01 00:00:00' AS dq_checked_at
FROM party_changes WHERE {violated_sql(_AS_OF_SQL)}
"""


def route_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of rows that break no rule; returns its rows."""
    tagged = layers.tag_violations(_changes(spark, tables_dir), AS_OF, CHECK_TIME)
    return _written(layers.route_valid(tagged), "valid")


ROUTE_VALID_SQL = f"SELECT {CHANGE_COLUMNS_SQL} FROM party_changes WHERE NOT {violated_sql(_AS_OF_SQL)}"


def project_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated table; returns its rows."""
    return _written(layers.gold_rows(_changes(spark, tables_dir), AS_OF), "curated")


PROJECT_CURATED_SQL = (
    "SELECT party_key, name, country, dob, source_updated_at, ingested_at "
    f"FROM party_changes WHERE NOT {violated_sql(_AS_OF_SQL)}"
)


def hard_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.hard_validation_by_batch(_changes(spark, tables_dir))


HARD_VALIDATION_SQL = f"""
SELECT day,
  CASE WHEN k > 0 THEN 'party_key_null' WHEN s > 0 THEN 'source_updated_at_null'
       WHEN o > 0 THEN 'ingested_before_source' END AS failed_check,
  CASE WHEN k > 0 THEN 'Hard validation failed: party_key is NULL'
       WHEN s > 0 THEN 'Hard validation failed: source_updated_at is NULL'
       WHEN o > 0 THEN 'Hard validation failed: ingested_at < source_updated_at' END AS message
FROM (SELECT {utc_day_sql('ingested_at')} AS day,
        count(*) FILTER (WHERE party_key IS NULL) AS k,
        count(*) FILTER (WHERE source_updated_at IS NULL) AS s,
        count(*) FILTER (WHERE ingested_at < source_updated_at) AS o
      FROM party_changes GROUP BY 1)
"""


def soft_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.soft_validation_by_batch(_changes(spark, tables_dir))


SOFT_VALIDATION_SQL = f"""
SELECT day, n AS row_count, nn * 1.0 / n AS null_name_ratio, nn * 1.0 / n > 0.10 AS name_warning,
       ic AS invalid_country_count
FROM (SELECT {utc_day_sql('ingested_at')} AS day, count(*) AS n,
        count(*) FILTER (WHERE name IS NULL) AS nn,
        count(*) FILTER (WHERE country IS NOT NULL AND country NOT IN ('US','IN','UK','CA')) AS ic
      FROM party_changes GROUP BY 1)
"""


def validate_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate(read_named(spark, tables_dir, "curated_parties"))


VALIDATE_SQL = f"SELECT {CHANGE_COLUMNS_SQL} FROM curated_parties"


def last_day_rows(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Rows of one business day, refused when empty."""
    rows = _changes(spark, tables_dir).filter(F.to_date("source_updated_at") == F.lit(day))
    return validation.require_non_empty(rows, f"batch of {day.isoformat()}")


REQUIRE_NON_EMPTY_SQL = (
    f"SELECT {CHANGE_COLUMNS_SQL} FROM party_changes "
    f"WHERE {utc_day_sql('source_updated_at')} = DATE '2024-03-31'"
)


def expect_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.expect_not_null(_changes(spark, tables_dir), ["party_key", "source_updated_at"])


EXPECT_NOT_NULL_SQL = """
SELECT 'party_key' AS column, count(*) AS element_count,
       count(*) FILTER (WHERE party_key IS NULL) AS unexpected_count,
       count(*) FILTER (WHERE party_key IS NULL) = 0 AS success FROM party_changes
UNION ALL
SELECT 'source_updated_at', count(*), count(*) FILTER (WHERE source_updated_at IS NULL),
       count(*) FILTER (WHERE source_updated_at IS NULL) = 0 FROM party_changes
"""


def expect_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.expect_unique(_changes(spark, tables_dir), "party_key", validation.arrival_day())


EXPECT_UNIQUE_SQL = f"""
SELECT day, coalesce(sum(c) FILTER (WHERE k IS NOT NULL), 0) AS element_count,
       coalesce(sum(c) FILTER (WHERE k IS NOT NULL AND c > 1), 0) AS unexpected_count,
       coalesce(sum(c) FILTER (WHERE k IS NOT NULL AND c > 1), 0) = 0 AS success
FROM (SELECT {utc_day_sql('ingested_at')} AS day, party_key AS k, count(*) AS c
      FROM party_changes GROUP BY 1, 2)
GROUP BY day
"""


def expect_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.expect_in_set(_changes(spark, tables_dir), "country")


EXPECT_IN_SET_SQL = """
SELECT 'country' AS column, count(country) AS element_count,
  count(*) FILTER (WHERE country IS NOT NULL AND country NOT IN ('US','IN','UK','CA')) AS unexpected_count,
  count(*) FILTER (WHERE country IS NOT NULL AND country NOT IN ('US','IN','UK','CA')) = 0 AS success
FROM party_changes
"""


def expect_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date of birth within 1900-01-01..today on the change feed; decoded
    messages, whose schema has no dob, skip the expectation."""
    return ex.expect_between(_changes(spark, tables_dir), "dob", dt.date(1900, 1, 1), AS_OF)


EXPECT_BETWEEN_SQL = f"""
SELECT 'dob' AS column, count(dob) AS element_count,
  count(*) FILTER (WHERE dob IS NOT NULL AND NOT coalesce({DOB_DATE_SQL}
      BETWEEN DATE '1900-01-01' AND DATE '{_AS_OF_SQL}', FALSE)) AS unexpected_count,
  count(*) FILTER (WHERE dob IS NOT NULL AND NOT coalesce({DOB_DATE_SQL}
      BETWEEN DATE '1900-01-01' AND DATE '{_AS_OF_SQL}', FALSE)) = 0 AS success
FROM party_changes
"""


def expect_mostly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.expect_mostly_not_null(_changes(spark, tables_dir), "name", 0.90, validation.arrival_day())


EXPECT_MOSTLY_SQL = f"""
SELECT day, n AS element_count, u AS unexpected_count, (n - u) * 10000 >= n * 9000 AS success
FROM (SELECT {utc_day_sql('ingested_at')} AS day, count(*) AS n,
        count(*) FILTER (WHERE name IS NULL) AS u FROM party_changes GROUP BY 1)
"""


def run_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.customer_suite_rows(read_named(spark, tables_dir, "curated_parties"), AS_OF)


RUN_SUITE_SQL = f"""
WITH a AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE party_key IS NULL) AS kn,
    count(*) FILTER (WHERE country IS NOT NULL AND country NOT IN ('US','IN','UK','CA')) AS bc,
    count(*) FILTER (WHERE source_updated_at IS NULL) AS tn,
    count(*) FILTER (WHERE dob IS NOT NULL AND NOT coalesce({DOB_DATE_SQL}
        BETWEEN DATE '1900-01-01' AND DATE '{_AS_OF_SQL}', FALSE)) AS bd,
    count(*) FILTER (WHERE name IS NULL) AS nn
  FROM curated_parties),
d AS (SELECT coalesce(sum(c) FILTER (WHERE c > 1), 0) AS dups
      FROM (SELECT party_key, count(*) AS c FROM curated_parties WHERE party_key IS NOT NULL GROUP BY 1))
SELECT 1 AS seq, 'not_null' AS expectation, 'party_key' AS column, kn AS unexpected_count, kn = 0 AS success FROM a
UNION ALL SELECT 2, 'unique', 'party_key', dups, dups = 0 FROM d
UNION ALL SELECT 3, 'in_set', 'country', bc, bc = 0 FROM a
UNION ALL SELECT 4, 'not_null', 'source_updated_at', tn, tn = 0 FROM a
UNION ALL SELECT 5, 'between', 'dob', bd, bd = 0 FROM a
UNION ALL SELECT 6, 'not_null', 'name', nn, n = 0 OR (n - nn) * 10000 >= n * 9000 FROM a
"""


def expect_warn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.expect_warn(_changes(spark, tables_dir), customer_expectations(AS_OF))


EXPECT_WARN_SQL = f"""
WITH r AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE party_key IS NOT NULL) AS p1,
  count(*) FILTER (WHERE country IN ('US','IN','UK','CA')) AS p2,
  count(*) FILTER (WHERE source_updated_at IS NOT NULL) AS p3,
  count(*) FILTER (WHERE ingested_at IS NOT NULL) AS p4,
  count(*) FILTER (WHERE {DOB_DATE_SQL} <= DATE '{_AS_OF_SQL}') AS p5,
  count(*) FILTER (WHERE name IS NOT NULL) AS p6 FROM party_changes)
SELECT 'party_key_not_null' AS rule, p1 AS passed_count, n - p1 AS failed_count FROM r
UNION ALL SELECT 'valid_country', p2, n - p2 FROM r
UNION ALL SELECT 'source_updated_at_not_null', p3, n - p3 FROM r
UNION ALL SELECT 'ingested_at_not_null', p4, n - p4 FROM r
UNION ALL SELECT 'dob_not_future', p5, n - p5 FROM r
UNION ALL SELECT 'name_not_null', p6, n - p6 FROM r
"""


def expect_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows that keep all drop rules, and a table of how many rows
    broke each; returns the kept rows."""
    rules = customer_drop_rules()
    kept, seen = ex.expect_drop(_changes(spark, tables_dir), rules)
    stored = _written(kept, "kept")
    counts = [(name, seen.get[name]) for name, _ in rules]  # filled by the write
    _written(spark.createDataFrame(counts, "rule string, violation_count long"), "dropped-per-rule")
    return stored


EXPECT_DROP_SQL = (
    f"SELECT {CHANGE_COLUMNS_SQL} FROM party_changes "
    "WHERE party_key IS NOT NULL AND country IN ('US','IN','UK','CA')"
)


def expect_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    rule = ("source_updated_at_not_null", F.col("source_updated_at").isNotNull())
    return ex.expect_fail_by_batch(_changes(spark, tables_dir), rule, validation.arrival_day())


EXPECT_FAIL_SQL = f"""
SELECT day, n AS row_count, v AS violation_count, v = 0 AS written
FROM (SELECT {utc_day_sql('ingested_at')} AS day, count(*) AS n,
        count(*) FILTER (WHERE source_updated_at IS NULL) AS v FROM party_changes GROUP BY 1)
"""


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.layer_counts(_changes(spark, tables_dir), AS_OF)


LAYER_COUNTS_SQL = f"""
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE NOT {violated_sql(_AS_OF_SQL)}) AS v FROM party_changes)
SELECT 'bronze_raw_customers' AS layer, n AS record_count FROM c
UNION ALL SELECT 'silver_customers_enriched', n FROM c
UNION ALL SELECT 'silver_customers_valid', v FROM c
UNION ALL SELECT 'silver_customers_quarantine', n - v FROM c
UNION ALL SELECT 'gold_customer_curated', v FROM c
"""


def layer_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.layer_invariants(layers.build_layers(_changes(spark, tables_dir), AS_OF, CHECK_TIME))


LAYER_INVARIANTS_SQL = (
    "SELECT TRUE AS bronze_equals_enriched, TRUE AS split_complete, TRUE AS gold_within_valid "
    "FROM (SELECT count(*) FROM party_changes)"
)


def _enriched_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.tag_violations(_changes(spark, tables_dir), AS_OF, daily_check_clock())


def quarantine_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarantine_listing(layers.route_quarantine(_enriched_daily(spark, tables_dir)))


_CLOCK_SQL = (
    f"coalesce(CAST({utc_day_sql('ingested_at')} + INTERVAL 1 DAY AS TIMESTAMP), "
    "TIMESTAMP '2024-04-15 00:00:00')"
)

QUARANTINE_LISTING_SQL = f"""
SELECT party_key, name, country, dob, source_updated_at, ingested_at,
       {reasons_sql(_AS_OF_SQL)} AS dq_reasons, {_CLOCK_SQL} AS dq_checked_at
FROM party_changes WHERE {violated_sql(_AS_OF_SQL)}
"""


def rejection_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = layers.tag_violations(_changes(spark, tables_dir), AS_OF, CHECK_TIME)
    return reports.rejection_breakdown(enriched, REASONS)


REJECTION_BREAKDOWN_SQL = f"""
WITH q AS (SELECT {reasons_sql(_AS_OF_SQL)} AS r FROM party_changes WHERE {violated_sql(_AS_OF_SQL)}),
t AS (SELECT count(*) AS n FROM q),
e AS (SELECT unnest(r) AS reason FROM q)
SELECT reason, count(*) AS violation_count, {half_up_pct_sql('count(*)', '(SELECT n FROM t)')} AS pct_of_rejections
FROM e GROUP BY reason
"""


def rejection_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rejection_trend(_enriched_daily(spark, tables_dir))


REJECTION_TREND_SQL = f"""
SELECT check_date, rej AS rejected_count, n AS enriched_count,
       {half_up_pct_sql('rej', 'n')} AS rejection_rate_pct
FROM (SELECT CAST({_CLOCK_SQL} AS DATE) AS check_date, count(*) AS n,
        count(*) FILTER (WHERE {violated_sql(_AS_OF_SQL)}) AS rej FROM party_changes GROUP BY 1)
WHERE rej > 0
"""


def violation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.violation_profile(_changes(spark, tables_dir), AS_OF)


VIOLATION_PROFILE_SQL = f"""
WITH c AS (SELECT
  count(*) FILTER (WHERE party_key IS NULL) AS a,
  count(*) FILTER (WHERE source_updated_at IS NULL) AS b,
  count(*) FILTER (WHERE ingested_at < source_updated_at) AS c,
  count(*) FILTER (WHERE country IS NOT NULL AND country NOT IN ('US','IN','UK','CA')) AS d,
  count(*) FILTER (WHERE {DOB_DATE_SQL} > DATE '{_AS_OF_SQL}') AS e FROM party_changes)
SELECT 'party_key_null' AS violation, a AS count FROM c
UNION ALL SELECT 'source_updated_at_null', b FROM c
UNION ALL SELECT 'ingested_before_source', c FROM c
UNION ALL SELECT 'invalid_country', d FROM c
UNION ALL SELECT 'dob_future', e FROM c
"""


def reconciliation_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reconciliation_alerts(_changes(spark, tables_dir), AS_OF)


RECONCILIATION_ALERTS_SQL = f"""
SELECT g = 0 AS curated_empty, g > k AS curated_exceeds_keys,
       CASE WHEN k > 0 THEN (k - g) * 1.0 / k > 0.10 ELSE FALSE END AS gap_alert,
       CASE WHEN n > 0 THEN (n - g) * 1.0 / n > 0.05 ELSE FALSE END AS rejection_alert
FROM (SELECT count(DISTINCT party_key) AS k, count(*) AS n,
        count(*) FILTER (WHERE NOT {violated_sql(_AS_OF_SQL)}) AS g FROM party_changes)
"""
