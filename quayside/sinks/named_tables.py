"""Tables addressed by their catalog name, changed in one step.

Rows are always written to a folder that the catalog doesn't know yet. One
catalog statement then makes them part of the table, so a job that fails
before it leaves the table as it was, and no row is written twice.

Data that a table no longer points to stays on storage, where running queries
may still read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.ordering import CUSTOMER_VERSION_ORDER, VersionOrder
from quayside.operators.upsert import SourceCheck, merge_frames, require_mergeable


def _new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder where the database of table ``name`` keeps its data."""
    *database, table = name.split(".")
    home = spark.catalog.getDatabase(database[-1] if database else spark.catalog.currentDatabase()).locationUri
    return f"{home.rstrip('/')}/{table}-{uuid.uuid4().hex}"


def _create(df: DataFrame, name: str, folder: str, partition: str | None = None) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    layout = f"partitioned by (`{partition}`)" if partition else ""
    df.sparkSession.sql(f"create table {name} ({columns}) using parquet {layout} location '{folder}'")


def replace_table(df: DataFrame, name: str) -> None:
    """Create a table or replace all its rows, also by a result that reads it.
    A table keeps its columns: other ones raise ``ValueError``."""
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    columns = [(f.name, f.dataType) for f in df.schema]
    if exists and columns != [(f.name, f.dataType) for f in spark.table(name).schema]:
        raise ValueError(f"{name} has other columns than {df.columns}")
    folder = _new_folder(spark, name)
    df.write.parquet(folder)
    if exists:
        spark.sql(f"alter table {name} set location '{folder}'")
    else:
        _create(df, name, folder)


def upsert_table(source: DataFrame, name: str, keys: Sequence[str] = ("party_key",), newer_only: bool = False,
                 order: VersionOrder = CUSTOMER_VERSION_ORDER) -> SourceCheck:
    """Merge rows with distinct keys into a table, matching columns by name.

    Creates the table when missing. Rows of known keys are replaced whole, or,
    with ``newer_only``, only by rows that come first in version order. The
    table is written anew, once; for many small merges use a ``StateTable``.
    """
    spark = source.sparkSession
    check = require_mergeable(source, keys)
    if spark.catalog.tableExists(name):
        source = merge_frames(spark.table(name), source, keys, newer_only, order, check.rows)
    replace_table(source, name)
    return check


class LoadTable:
    """A table that grows by numbered loads, each in a partition ``load``.

    A load counts from the moment its partition is in the catalog; adding a
    load again replaces its rows.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def loads(self) -> list[int]:
        """Numbers of the complete loads; none while the table is missing."""
        if not self.spark.catalog.tableExists(self.name):
            return []
        return sorted(int(r[0].split("=")[1]) for r in self.spark.sql(f"show partitions {self.name}").collect())

    def add(self, rows: DataFrame, load: int) -> None:
        """Append rows as load ``load``, in evenly filled files."""
        if not self.spark.catalog.tableExists(self.name):
            _create(rows.withColumn("load", F.lit(load).cast("long")), self.name, _new_folder(self.spark, self.name), "load")
        columns = [c for c in self.spark.table(self.name).columns if c != "load"]
        folder = _new_folder(self.spark, self.name)
        rows.select(*columns).hint("rebalance").write.parquet(folder)
        known = load in self.loads()
        self.spark.sql(f"alter table {self.name} partition (load = {load}) set location '{folder}'" if known else
                       f"alter table {self.name} add partition (load = {load}) location '{folder}'")

    def read(self, after: int = 0) -> DataFrame:
        """Rows of the loads after a given one; other partitions are not read."""
        return self.spark.table(self.name).where(F.col("load") > after)
