"""Change messages from a message log: ``(msg_offset, msg_partition, msg_key,
published_at, value)`` with a JSON ``value``.

The same functions serve a batch table and a streaming DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.functions import json_messages as jm
from quayside.schemas import CHANGE_COLUMNS, MESSAGE_SCHEMA
from quayside.sinks.storage import count_files


def decode_json_messages(messages: DataFrame) -> DataFrame:
    """One typed row per message: ``msg_offset``, the seven change fields and
    ``is_malformed`` (the value is not a JSON object)."""
    return jm.with_parsed(messages).select("msg_offset", *jm.change_fields(), "is_malformed")


def conform_records(messages: DataFrame, arrival_col: str = "published_at") -> DataFrame:
    """Bronze rows: the decoded change fields with the arrival time injected.

    ``ingested_at`` is the time the row reached us (by default the message's
    publish time), whatever the producer wrote in the JSON.
    """
    by_name = dict(zip(CHANGE_COLUMNS, jm.change_fields(), strict=True))
    by_name["ingested_at"] = F.col(arrival_col).cast("timestamp").alias("ingested_at")
    return jm.with_parsed(messages).select("msg_offset", *[by_name[c] for c in CHANGE_COLUMNS])


def message_decode_report(messages: DataFrame) -> DataFrame:
    """Per log partition: messages, malformed, missing fields, numeric keys and
    replays (same value byte for byte as a message with a smaller offset).

    Replays are found by one shuffle on the value; every other count comes
    from the same scan, aggregated partially before the shuffle.
    """
    value = F.col("value")
    first_offset = F.min("msg_offset").over(Window.partitionBy("value"))
    flagged = messages.select(
        "msg_partition",
        jm.is_malformed(value).alias("malformed"),
        jm.lacks_fields(value).alias("missing"),
        jm.has_numeric_key(value).alias("numeric"),
        (F.col("msg_offset") > first_offset).alias("replay"),
    )
    return flagged.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("malformed").alias("malformed"),
        F.count_if("missing").alias("missing_fields"),
        F.count_if("numeric").alias("numeric_keys"),
        F.count_if("replay").alias("replays"),
    ).orderBy("msg_partition")


def read_message_log(spark: SparkSession, path: str, files_per_batch: int = 1, max_batches: int | None = None) -> DataFrame:
    """Open a folder of message-log segment files as a stream.

    Each segment is a Parquet file of messages; ``files_per_batch`` segments
    form one micro-batch. Each batch has a fixed cost, so a long backlog is
    better drained in larger batches: with ``max_batches``, the segments that
    are there now are spread over no more than that many. A log connector (for
    example Kafka) can be used in its place as long as it yields the same five
    columns.
    """
    if max_batches:
        files_per_batch = max(files_per_batch, math.ceil(count_files(spark, path) / max_batches))
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
