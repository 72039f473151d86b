"""What consumers of the current state get: one best record per customer, and
the changes that each daily load made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.ordering import CUSTOMER_VERSION_ORDER
from quayside.functions.rules import country_allowed, dob_date
from quayside.operators.dedup import current_state, latest_per_key
from quayside.plans.quality import AS_OF
from quayside.plans.sql_snippets import DOB_DATE_SQL
from quayside.schemas import CHANGE_COLUMNS
from quayside.session import materialize
from quayside.sinks.state_table import StateTable
from quayside.sources.tables import read_named

STATE = ("name", "dob", "country", "is_deleted")


def golden_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's newest usable name, date of birth, country and deletion
    mark, each taken from the newest row that has one."""
    usable = {"name": F.col("name"), "dob": F.when(dob_date() <= F.lit(AS_OF), F.col("dob")),
              "country": F.when(country_allowed(), F.col("country"))}
    # rows of one moment are settled first, which also spreads a frequent key over many tasks
    moments = read_named(spark, tables_dir, "party_changes").where("party_key is not null").groupBy(
        "party_key", "source_updated_at", "ingested_at").agg(
        *[F.min(value).alias(c) for c, value in usable.items()], F.max("is_deleted").alias("is_deleted"))
    moment = F.struct("source_updated_at", "ingested_at")
    newest = lambda value, c: F.max_by(value, F.when(F.col(c).isNotNull(), moment))
    fields = [f for c in usable for f in (newest(c, c).alias(c), newest("source_updated_at", c).alias(f"{c}_updated_at"))]
    return moments.groupBy("party_key").agg(*fields, newest("is_deleted", "is_deleted").alias("is_deleted"))


_NEWEST = "ORDER BY source_updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST"
GOLDEN_RECORDS_SQL = f"""
WITH feed AS (SELECT * FROM party_changes WHERE party_key IS NOT NULL),
names AS (SELECT party_key, name, source_updated_at AS name_updated_at FROM feed WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY party_key {_NEWEST}, name) = 1),
dobs AS (SELECT party_key, dob, source_updated_at AS dob_updated_at FROM feed WHERE {DOB_DATE_SQL} <= DATE '{AS_OF}'
  QUALIFY row_number() OVER (PARTITION BY party_key {_NEWEST}, dob) = 1),
countries AS (SELECT party_key, country, source_updated_at AS country_updated_at FROM feed WHERE country IN ('US', 'IN', 'UK', 'CA')
  QUALIFY row_number() OVER (PARTITION BY party_key {_NEWEST}, country) = 1),
marks AS (SELECT party_key, is_deleted FROM feed WHERE is_deleted IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY party_key {_NEWEST}, is_deleted DESC) = 1)
SELECT * FROM (SELECT DISTINCT party_key FROM feed) LEFT JOIN names USING (party_key) LEFT JOIN dobs USING (party_key)
  LEFT JOIN countries USING (party_key) LEFT JOIN marks USING (party_key)
"""


def state_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """What loading ``changes`` by arrival day, newer versions only, does to the
    ``stored`` current state: a row per key and day that adds the key or
    changes its state."""
    days = latest_per_key(changes.withColumn("load_date", F.to_date("ingested_at")), ["party_key", "load_date"])
    keys = days.select("party_key").distinct()
    before = stored.join(keys, "party_key", "left_semi").withColumn("load_date", F.lit(None).cast("date"))
    columns = [*CHANGE_COLUMNS, "load_date"]
    # a key has at most a row per day here, however frequent it is
    by_key = Window.partitionBy("party_key")
    place = F.row_number().over(by_key.orderBy(*CUSTOMER_VERSION_ORDER.columns(), F.col("load_date").asc_nulls_first()))
    loads = by_key.orderBy(F.col("load_date").asc_nulls_first())
    state = F.min_by(F.struct(*STATE), "place").over(loads.rowsBetween(Window.unboundedPreceding, 0))
    steps = before.select(*columns).unionByName(days.select(*columns)).withColumn("place", place).select(
        "party_key", "load_date", state.alias("new")).withColumn("old", F.lag("new").over(loads))
    was, now = (F.coalesce(F.col(f"{s}.is_deleted"), F.lit(False)) for s in ("old", "new"))
    change = F.when(F.col("old").isNull(), "created").when(now & ~was, "deleted").when(was & ~now, "restored").otherwise("updated")
    return steps.where(F.col("load_date").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))).select(
        "party_key", "load_date", change.alias("change"), "new.*")


def load_and_publish(changes: DataFrame, target: StateTable, log_path: str) -> DataFrame:
    """Load the arrival days that the table lacks and publish what they change
    to a log with a partition per day. Returns the log.

    The log is written before the merge that makes its days count as loaded.
    A run repeated after a failure writes the same days again, and a day that
    was loaded publishes nothing more.
    """
    spark = changes.sparkSession
    day = F.unix_date(F.to_date("ingested_at"))
    pending = changes.where(F.col("party_key").isNotNull() & (day > target.last_batch("publish")))
    last = pending.agg(F.max(day)).first()[0]
    published = state_changes(target.read(), pending)
    published.hint("rebalance", "load_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(log_path)
    if last is not None:
        target.merge(materialize(current_state(pending).select(*CHANGE_COLUMNS), "loaded"), newer_only=True, batch=("publish", last))
    return spark.read.schema(published.schema).parquet(log_path).select(*published.columns)
