"""Writers with a chosen file layout.

A rerun must not duplicate data, so every append is tied to an id whose
folder is replaced on rerun (dynamic partition overwrite), and every
replacement of a table that is also read in the same plan is staged first:
Spark deletes an overwritten folder before the plan reading it has run.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.session import MB, work_path
from quayside.sinks.storage import list_data_files, remove_own_folder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * MB


def append_balanced(df: DataFrame, path: str, load_id: str, num_files: int | None = None,
                    load_col: str = "load_id") -> None:
    """Append a load as evenly filled files under
    ``<path>/<load_col>=<load_id>``; writing the same load id again replaces
    that load's files instead of adding to them, also when nothing is left to
    write. Without ``num_files`` the number of files follows the size of the
    data (adaptive execution's advisory partition size)."""
    even = df.hint("rebalance") if num_files is None else df.repartition(num_files)
    replace_partition(even, path, load_col, load_id)


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Replace the rows of one partition folder, which an empty result empties."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        f"{path.rstrip('/')}/{column}={quote(str(value), safe=' ')}")


def append_by_key(df: DataFrame, path: str, load_id: str, num_files: int, keys: Sequence[str]) -> None:
    """Append a load so that all rows of a key land in the same file (hash
    partitioning on the key; a hot key makes its file large). The same load id
    again replaces the load."""
    replace_partition(df.repartition(num_files, *keys), path, "load_id", load_id)


def append_coalesced(df: DataFrame, path: str, load_id: str, num_files: int) -> None:
    """Append a load with at most ``num_files`` files by merging input
    partitions, without a shuffle. The same load id again replaces the load."""
    replace_partition(df.coalesce(num_files), path, "load_id", load_id)


def overwrite_table(df: DataFrame, path: str | None = None, table: str | None = None,
                    partition_by: Sequence[str] = ()) -> None:
    """Create a table or replace its whole content with a batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table is not None:
        writer.saveAsTable(table)
    else:
        writer.parquet(path)


def replace_staged(spark: SparkSession, df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Replace a table with a result that may read the same table.

    The result is first written in full to a staging folder under the
    checkpoint root, then copied over the table, then the staging folder
    (made here) is removed. A single writer is assumed; the replacement is not
    atomic. Tables addressed by name are replaced in one step instead.
    """
    stage = work_path(spark, "stage")
    df.write.parquet(stage)
    staged = spark.read.schema(df.schema).parquet(stage)
    if num_files is not None:
        staged = staged.coalesce(num_files)
    staged.write.mode("overwrite").parquet(path)
    remove_own_folder(spark, stage)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions that a result has rows for, written once.

    The result may read the same table: Spark writes it beside the table and
    exchanges the folders after every task has ended.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "ingestion_date",
                      mode: str = "append") -> None:
    """Write with one folder per value of ``partition_col``. Rows are gathered
    by value first, so a folder gets few files; a large value is split."""
    df.hint("rebalance", partition_col).write.mode(mode).partitionBy(partition_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with its declared schema, so that a text
    partition column stays text instead of being inferred as a date."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def estimated_bytes(df: DataFrame) -> int:
    """Size estimate of a result from the optimizer's statistics (for a
    Parquet scan, the bytes on disk of the files read)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def write_target_size(df: DataFrame, path: str, target_bytes: int = TARGET_FILE_BYTES,
                      mode: str = "overwrite") -> int:
    """Write aiming at ``target_bytes`` per file without a fixed file count.

    The file count is ``ceil(estimated bytes / target)``; rows are spread
    round-robin so files come out even. Returns the number of files asked for.
    """
    n = max(1, math.ceil(estimated_bytes(df) / target_bytes))
    df.repartition(n).write.mode(mode).parquet(path)
    spark = df.sparkSession
    sizes = sorted(f.size for f in list_data_files(spark, path))
    off = [s for s in sizes[:-1] if not (target_bytes // 4 <= s <= target_bytes * 2)] if len(sizes) > 1 else []
    if off:
        log.warning("%d files outside the size bounds around %d bytes", len(off), target_bytes)
    return n
