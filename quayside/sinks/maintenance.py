"""Table maintenance as ordinary Spark jobs: file statistics, compaction,
conditional compaction and clustering by key.

File statistics come from the file listing alone (``binaryFile`` without its
content column, or the Hadoop listing), never from reading rows.
"""

from __future__ import annotations

import math
import re
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.sinks.storage import list_data_files
from quayside.sinks.writers import TARGET_FILE_BYTES, replace_partitions, replace_staged


def file_stats(spark: SparkSession, path: str, suffix: str = ".parquet") -> DataFrame:
    """One row: data file count, total bytes and mean file size.

    The ``binaryFile`` source lists the folder on the cluster; only ``length``
    is selected, so no file content is read. Hidden and bookkeeping files
    (names starting with '_' or '.') are skipped by the file index.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("length")
    )
    return files.agg(
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_bytes"),
    ).select(
        "file_count",
        "total_bytes",
        F.try_divide(F.col("total_bytes").cast("double"), F.col("file_count").cast("double")).alias(
            "mean_file_bytes"
        ),
    )


@dataclass
class CompactionResult:
    path: str
    files_removed: int
    files_added: int
    bytes_written: int
    files_skipped: int
    execution_time_ms: int


def compact(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
    """Rewrite a table as ``ceil(total bytes / target)`` files (at least one)
    with the same rows.

    A partitioned table keeps its folders, named by the same text, and has at
    least one file in each.

    Input partitions are merged without a shuffle (``coalesce``). The new
    files are complete before they take the place of the old ones. A table already at or below that file count is left
    as it is and its files are reported as skipped.
    """
    started = time.monotonic()
    before = list_data_files(spark, path)
    total = sum(f.size for f in before)
    columns, folders = _partitions(path, [f.path for f in before])
    want = max(1, math.ceil(total / target_bytes), folders)
    if len(before) <= want:
        elapsed = max(1, int((time.monotonic() - started) * 1000))
        return CompactionResult(path, 0, 0, 0, len(before), elapsed)
    df = spark.read.parquet(path)
    if columns:
        # text keeps the folder names as they are
        schema = StructType([StructField(f.name, StringType()) if f.name in columns else f for f in df.schema])
        df = spark.read.schema(schema).parquet(path).hint("rebalance", *columns)
        replace_partitions(df, path, columns)
    else:
        replace_staged(spark, df.coalesce(want), path, num_files=want)
    after = list_data_files(spark, path)
    elapsed = max(1, int((time.monotonic() - started) * 1000))
    return CompactionResult(path, len(before), len(after), sum(f.size for f in after), 0, elapsed)


def _partitions(path: str, files: list[str]) -> tuple[list[str], int]:
    """Partition columns and number of partition folders of a table's files."""
    depth = len([p for p in path.split("/") if p])
    folders = {tuple(p for p in f.split("/")[:-1] if "=" in p)[-_levels(f, depth):] for f in files if _levels(f, depth)}
    return [p.split("=", 1)[0] for p in next(iter(folders), ())], len(folders)


def _levels(file: str, depth: int) -> int:
    """Partition folders between a table's folder and a file."""
    parts = [p for p in re.sub(r"^\w+:", "", file).split("/") if p]
    return sum("=" in p for p in parts[depth:-1])


def compaction_metrics(spark: SparkSession, results: list[CompactionResult]) -> DataFrame:
    """Compaction results as a report table."""
    return spark.createDataFrame(
        [
            (r.path, r.files_removed, r.files_added, r.bytes_written, r.files_skipped, r.execution_time_ms)
            for r in results
        ],
        "path string, files_removed bigint, files_added bigint, bytes_written bigint, "
        "files_skipped bigint, execution_time_ms bigint",
    )


@dataclass
class ConditionalCompaction:
    table_name: str
    file_count_before: int
    compacted: bool
    file_count_after: int


def compact_if_needed(
    spark: SparkSession,
    path: str,
    table_name: str | None = None,
    threshold: int = 1000,
    target_bytes: int = TARGET_FILE_BYTES,
) -> ConditionalCompaction:
    """Compact only when the table holds more than ``threshold`` data files."""
    count = len(list_data_files(spark, path))
    if count > threshold:
        compact(spark, path, target_bytes)
        after = len(list_data_files(spark, path))
        return ConditionalCompaction(table_name or path, count, True, after)
    return ConditionalCompaction(table_name or path, count, False, count)


def cluster_by_key(df: DataFrame, path: str, key: str, num_files: int = 8) -> None:
    """Write so that close keys share files: range partitioning gives each
    file a key range that no other file overlaps (all rows of a key in one
    file, NULL keys first), and rows are sorted by key within each file."""
    (
        df.repartitionByRange(num_files, F.col(key).asc_nulls_first())
        .sortWithinPartitions(F.col(key).asc_nulls_first())
        .write.mode("overwrite")
        .parquet(path)
    )
