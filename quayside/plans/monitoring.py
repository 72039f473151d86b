"""Watching the change feed from day to day: rule violations against the weeks
before, and the formats in which values are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.rules import customer_violations
from quayside.plans.quality import AS_OF
from quayside.plans.sql_snippets import DOB_DATE_SQL, utc_day_sql
from quayside.session import work_path
from quayside.sources.tables import read_named

RULES = ("party_key_null", "source_updated_at_null", "name_null", "invalid_country", "dob_invalid_or_future")
TEXT_COLUMNS = ("party_key", "name", "dob", "country")
BASELINE_DAYS = 14


def log_violations(changes: DataFrame, log_path: str, as_of=AS_OF) -> None:
    """Write rows and violations per rule and arrival day to a log with a
    partition per day. A day measured again replaces its metrics."""
    rules = dict(customer_violations(as_of))
    # all rules are counted in one pass, and a day ships one row per task
    days = changes.where("ingested_at is not null").groupBy(F.to_date("ingested_at").alias("arrival_date")).agg(
        F.count("*").alias("row_count"), *[F.count_if(rules[r]).alias(r) for r in RULES])
    metrics = days.unpivot(["arrival_date", "row_count"], list(RULES), "rule", "violation_count")
    metrics.repartition("arrival_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "arrival_date").parquet(log_path)


def alerts(log: DataFrame, factor: int = 2) -> DataFrame:
    """The log with each rule's share of violations over the two weeks before a
    day, and an alert where the day's own share is more than ``factor`` times
    that. The shares are compared as products of whole numbers."""
    before = Window.partitionBy("rule").orderBy(F.unix_date("arrival_date")).rangeBetween(-BASELINE_DAYS, -1)
    rows, violations = F.sum("row_count").over(before), F.sum("violation_count").over(before)
    worse = F.col("violation_count") * rows > F.lit(factor) * violations * F.col("row_count")
    return log.select("rule", "arrival_date", "row_count", "violation_count", (violations / rows).alias("baseline_share"),
                      F.coalesce(worse, F.lit(False)).alias("is_alert"))


def quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per rule and arrival day, with alerts for unusual days."""
    path = work_path(spark, "violation-log")
    log_violations(read_named(spark, tables_dir, "party_changes"), path)
    return alerts(spark.read.parquet(path))


QUALITY_ALERTS_SQL = f"""
WITH tagged AS (
  SELECT {utc_day_sql("ingested_at")} AS arrival_date, unnest([
    {{'rule': 'party_key_null', 'bad': party_key IS NULL}},
    {{'rule': 'source_updated_at_null', 'bad': source_updated_at IS NULL}},
    {{'rule': 'name_null', 'bad': name IS NULL}},
    {{'rule': 'invalid_country', 'bad': country IS NOT NULL AND country NOT IN ('US', 'IN', 'UK', 'CA')}},
    {{'rule': 'dob_invalid_or_future', 'bad': {DOB_DATE_SQL} IS NULL OR {DOB_DATE_SQL} > DATE '{AS_OF}'}}]) AS r
  FROM party_changes WHERE ingested_at IS NOT NULL),
days AS (
  SELECT r.rule AS rule, arrival_date, count(*) AS row_count, count(*) FILTER (r.bad) AS violation_count FROM tagged GROUP BY ALL),
based AS (
  SELECT d.rule, d.arrival_date, d.row_count, d.violation_count, sum(b.violation_count) AS v, sum(b.row_count) AS n
  FROM days d LEFT JOIN days b ON b.rule = d.rule AND b.arrival_date BETWEEN d.arrival_date - 14 AND d.arrival_date - 1
  GROUP BY ALL)
SELECT rule, arrival_date, row_count, violation_count, v / n AS baseline_share,
  coalesce(violation_count * n > 2 * v * row_count, FALSE) AS is_alert
FROM based
"""


def value_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formats of the text columns: digits as 9, runs of letters as A, a or U."""
    # equal values meet first, so formats are found and counted once per value
    values = read_named(spark, tables_dir, "party_changes").select(*TEXT_COLUMNS).unpivot(
        [], list(TEXT_COLUMNS), "column_name", "value").where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    shape = F.col("value")
    for pattern, sign in (("[0-9]", "9"), ("[A-Z]+", "A"), ("[a-z]+", "a"), (r"[^\x00-\x7F]+", "U")):
        shape = F.regexp_replace(shape, pattern, sign)
    return values.groupBy("column_name", shape.alias("value_format")).agg(
        F.sum("n").alias("value_count"), F.count("*").alias("distinct_count"), F.min("value").alias("example"))


VALUE_FORMATS_SQL = r"""
WITH texts AS (UNPIVOT (SELECT party_key, name, dob, country FROM party_changes) ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    value, '[0-9]', '9', 'g'), '[A-Z]+', 'A', 'g'), '[a-z]+', 'a', 'g'), '[^\x00-\x7F]+', 'U', 'g') AS value_format,
  count(*) AS value_count, count(DISTINCT value) AS distinct_count, min(value) AS example
FROM texts GROUP BY ALL
"""
