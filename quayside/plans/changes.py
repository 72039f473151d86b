"""Reports of what changed: customer histories, daily client changes,
conflicting key spellings and fields of the change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json_messages import is_malformed
from quayside.functions.ordering import VersionOrder
from quayside.operators import dedup, history
from quayside.plans.sql_snippets import VERSION_ORDER_SQL
from quayside.schemas import CHANGE_COLUMNS
from quayside.sources.tables import read_named

STATE = ("name", "dob", "country", "is_deleted")
# At one business time, the first of these counts.
SAME_TIME_ORDER = VersionOrder(newest_first=("ingested_at",), true_first=("is_deleted",), ascending=("name", "dob", "country"))
CLIENT_ORDER = VersionOrder(newest_first=("updated_at",), ascending=("status", "balance"))


def party_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each customer's state held, soft deletes included."""
    return history.periods(read_named(spark, tables_dir, "party_changes"), "party_key", "source_updated_at", STATE, SAME_TIME_ORDER)


PARTY_HISTORY_SQL = f"""
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY party_key, source_updated_at ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM party_changes WHERE party_key IS NOT NULL AND source_updated_at IS NOT NULL),
states AS (
  SELECT *, {{'n': name, 'b': dob, 'c': country, 'd': is_deleted}} AS state FROM versions WHERE rn = 1),
starts AS (
  SELECT *, lag(state) OVER w IS DISTINCT FROM state OR row_number() OVER w = 1 AS begins
  FROM states WINDOW w AS (PARTITION BY party_key ORDER BY source_updated_at))
SELECT party_key, source_updated_at AS valid_from,
  lead(source_updated_at) OVER (PARTITION BY party_key ORDER BY source_updated_at) AS valid_to, name, dob, country, is_deleted
FROM starts WHERE begins
"""


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose status or balance differs from the last drop that held them."""
    drops = read_named(spark, tables_dir, "snapshot_drops").where("client_id is not null")
    return history.changes_between(dedup.latest_per_key(drops, ["client_id", "drop_date"], CLIENT_ORDER),
                                   "client_id", "drop_date", ("status", "balance"))


SNAPSHOT_CHANGES_SQL = """
WITH clients AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, drop_date
    ORDER BY updated_at DESC NULLS LAST, status NULLS LAST, balance NULLS LAST) AS rn
  FROM snapshot_drops WHERE client_id IS NOT NULL),
pairs AS (
  SELECT client_id, drop_date, lag(drop_date) OVER w AS previous_drop_date, lag(status) OVER w AS previous_status, status,
    lag(balance) OVER w AS previous_balance, balance
  FROM clients WHERE rn = 1 WINDOW w AS (PARTITION BY client_id ORDER BY drop_date))
SELECT * FROM pairs WHERE previous_drop_date IS NOT NULL
  AND (status IS DISTINCT FROM previous_status OR balance IS DISTINCT FROM previous_balance)
"""


def key_spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that arrive in several spellings, with blanks around or leading
    zeros, so that one customer would be stored more than once."""
    plain = F.regexp_replace(F.trim("party_key"), "^0+(?=.)", "").alias("plain_key")
    # rows of a spelling are counted before spellings meet, so a frequent key ships one row per task
    spelled = read_named(spark, tables_dir, "party_changes").where("party_key is not null").groupBy("party_key").agg(
        F.count("*").alias("n")).select("party_key", plain, "n")
    found = spelled.groupBy("plain_key").agg(
        F.array_sort(F.collect_list("party_key")).alias("spellings"), F.sum("n").alias("row_count"))
    return found.where(F.size("spellings") > 1)


KEY_SPELLING_CONFLICTS_SQL = """
SELECT regexp_replace(trim(party_key, ' '), '^0+(.)', '\\1') AS plain_key,
  list_sort(list(DISTINCT party_key)) AS spellings, count(*) AS row_count
FROM party_changes WHERE party_key IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT party_key) > 1
"""


def message_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names and JSON types that the change messages carry, and since when."""
    return field_types(spark, read_named(spark, tables_dir, "party_messages"))


def field_types(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """A row per top-level field and JSON type of ``value``; values that are
    no JSON object are left out. No schema is assumed."""
    objects = messages.where(~is_malformed(F.col("value"))).select("published_at", F.try_parse_json("value").alias("object"))
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("object").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").when(
        kind == "OBJECT", "object").when(kind == "ARRAY", "array").otherwise("number")
    return fields.groupBy(F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count("*").alias("message_count"), F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at")).withColumn("is_declared", F.col("field").isin(*CHANGE_COLUMNS))


MESSAGE_SCHEMA_SQL = """
WITH objects AS (
  SELECT published_at, value::JSON AS object FROM party_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
fields AS (
  SELECT published_at, e.key AS field, e.type AS type FROM objects, json_each(object) AS e)
SELECT field, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
  count(*) AS message_count, min(published_at) AS first_published_at, max(published_at) AS last_published_at,
  field IN ('party_key', 'source_updated_at', 'name', 'dob', 'country', 'is_deleted', 'ingested_at') AS is_declared
FROM fields GROUP BY ALL
"""
