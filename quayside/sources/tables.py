"""Reading tables by catalog name or by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.session import ensure_utc


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(
    spark: SparkSession,
    name: str | None = None,
    path: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table by catalog name or a Parquet table by path.

    Filters and projections applied later are pushed into the Parquet scan by
    the optimizer, so callers should not select columns eagerly.
    """
    if (name is None) == (path is None):
        raise ValueError("give exactly one of name and path")
    if name is not None:
        return spark.table(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` tables.

    Pins the session zone to UTC first: every day bucket and every time
    written without a zone in this package is a UTC one.
    """
    ensure_utc(spark)
    return scan_table(spark, path=table_path(root, name))


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """A table that other jobs append to, read as a stream of its new files,
    so that each layer can follow the one before it."""
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
