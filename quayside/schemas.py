"""Schemas and constants of the customer change-data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns of one customer version, in table order.
CHANGE_COLUMNS = [
    "party_key",
    "source_updated_at",
    "name",
    "dob",
    "country",
    "is_deleted",
    "ingested_at",
]

# Change rows as stored in tables: dob is kept as text and parsed on demand.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("party_key", T.StringType()),
        T.StructField("source_updated_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Declared schema of the bulk CSV deliveries: dob is a date there.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("party_key", T.StringType()),
        T.StructField("source_updated_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Header line of every bulk delivery file.
FEED_HEADER = "party_key,source_updated_at,name,dob,country,is_deleted,ingested_at"

# Text formats of the deliveries.
FEED_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# Country codes the business supports.
ALLOWED_COUNTRIES = ("US", "IN", "UK", "CA")

# Gold curated projection, in column order.
GOLD_COLUMNS = ["party_key", "name", "country", "dob", "source_updated_at", "ingested_at"]

# Columns of one client row in a daily snapshot drop (drop_date is the folder).
SNAPSHOT_COLUMNS = [
    "client_id",
    "name",
    "country",
    "segment",
    "status",
    "balance",
    "updated_at",
]

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Run metadata stamped on every loaded snapshot row, all text.
RUN_METADATA_COLUMNS = ["ingestion_date", "ingestion_ts", "run_id"]

# Messages as a message log delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
