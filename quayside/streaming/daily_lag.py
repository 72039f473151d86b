"""Arrival lag per business day over a message stream.

A day closes a while after it ends, by the publish times seen so far (the
watermark). Only open days are kept in the state, as sums. What a closed day
had is stored and leaves the state. A message of a closed day opens no day
again: its sums are stored beside the earlier ones, and reading adds them up,
so late messages count and no order of reading changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions import json_messages as jm
from quayside.schemas import CHANGE_COLUMNS
from quayside.streaming.layer_log import StoredLayer
from quayside.streaming.sinks import run_available

SUMS = ("on_time_count", "late_count", "lag_micros")
SCHEMA = StructType()
for _name, _type in (("update_date", "date"), ("on_time_count", "long"), ("late_count", "long"), ("lag_micros", "decimal(38,0)"),
                     ("max_micros", "long"), ("is_open", "boolean"), ("watermark", "timestamp"), ("batch", "long")):
    SCHEMA.add(_name, _type)


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("update_date").agg(
        *[F.sum(c).cast(SCHEMA[c].dataType).alias(c) for c in SUMS], F.max("max_micros").alias("max_micros"))


class DailyLag:
    """Lag sums below ``path``. A day closes ``hours`` after its end."""

    def __init__(self, spark: SparkSession, path: str, hours: int = 24):
        self.spark, self.hours = spark, hours
        self.stored = StoredLayer(spark, path, SCHEMA)

    def _closes(self):
        return F.col("update_date").cast("timestamp") + F.make_interval(hours=F.lit(24 + self.hours))

    def _sums(self, messages: DataFrame) -> DataFrame:
        """Sums of new messages by day; those without a business time are left out."""
        updated = dict(zip(CHANGE_COLUMNS, jm.change_fields(), strict=True))["source_updated_at"]
        timed = jm.with_parsed(messages).select("published_at", updated).where("source_updated_at is not null")
        lag = F.unix_micros("published_at") - F.unix_micros("source_updated_at")
        days = timed.withColumn("update_date", F.to_date("source_updated_at"))
        on_time = F.col("published_at") < self._closes()
        return days.groupBy("update_date").agg(
            F.count_if(on_time).alias("on_time_count"), F.count_if(~on_time).alias("late_count"),
            F.coalesce(F.sum(F.when(on_time, lag.cast("decimal(20,0)"))), F.lit(0)).alias("lag_micros"),
            F.max(F.when(on_time, lag)).alias("max_micros"))

    def _sink(self, messages: DataFrame, batch: int) -> None:
        seen = messages.agg(F.max("published_at").alias("t")).first()["t"]
        before = self.stored.batch(batch - 1)
        known = before.agg(F.max("watermark").alias("t")).first()["t"]
        watermark = max((t for t in (seen, known) if t), default=None)
        sums = self._sums(messages).coalesce(1)  # a row per day
        days = _added_up(sums.unionByName(before.where("is_open").drop("is_open", "watermark", "batch"))).coalesce(1)
        self.stored.append(days.withColumns({
            "is_open": self._closes() > F.lit(watermark), "watermark": F.lit(watermark).cast("timestamp"),
            "batch": F.lit(batch).cast("long")}), batch)

    def load(self, messages: DataFrame, checkpoint: str) -> None:
        """Count the messages of a stream that are available now."""
        run_available(messages, self._sink, checkpoint).awaitTermination()

    def read(self) -> DataFrame:
        """``update_date``, ``on_time_count``, ``late_count``, and average and
        largest lag of on-time messages in seconds, null when there are none."""
        rows = self.stored.read()
        last = rows.agg(F.max("batch").alias("b")).first()["b"]
        rows = rows.where(~F.col("is_open") | (F.col("batch") == F.lit(last)))  # earlier open days went on
        return _added_up(rows).select(
            "update_date", "on_time_count", "late_count",
            F.try_divide(F.col("lag_micros").cast("double") / 1e6, F.col("on_time_count")).alias("avg_lag_seconds"),
            (F.col("max_micros") / 1e6).alias("max_lag_seconds"))
