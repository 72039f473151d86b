"""Intermediate tables in the shared checkpoint folder, and the package's way
to the Python workers."""

from __future__ import annotations

import tempfile
import weakref
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import quayside

from quayside.session import work_path
from quayside.sinks.storage import remove_own_folder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def store(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table once and read it back.

    Later actions read the files, so they neither recompute the table nor
    depend on executors that may be lost. Shuffle files are removed as soon as
    a query ends, unless the session says otherwise: the next step reads the
    table, and shuffles of finished steps would only fill the disks.
    """
    spark = df.sparkSession
    if CLEANUP_SETTING not in spark.conf.getAll:
        spark.conf.set(CLEANUP_SETTING, True)
    path = work_path(spark, label)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _paths[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``store`` returned and that no later query reads."""
    for table in tables:
        remove_own_folder(table.sparkSession, _paths.pop(table))


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, so that
    it need not be installed on the executors.

    Also bounds what a worker is handed at once by bytes: rows alone don't,
    with texts of any length. A bound that the session already has stays.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(quayside.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="quayside-")) / "quayside.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in package.rglob("*.py"):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


_shipped: set[str] = set()


def parts_of(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, to hold fewer texts at once."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
        pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by long ``keys`` as tables of whole groups, with the places
    where groups start and the number of rows at the end."""
    held = None
    for batch in batches:
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])]).combine_chunks()
        place = np.stack([held[c].to_numpy() for c in keys])
        starts = np.concatenate([[0], np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1])
        if len(starts) > 1:
            yield held.slice(0, starts[-1]), starts
        held = held.slice(starts[-1])
    if held:
        yield held, np.array([0, len(held)])


def in_chunks(members: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Deal the members of every group to its ``chunks`` chunks, and every
    pair of chunks (``one`` and ``two``) its members, so that large groups can
    be compared in many tasks. A hash of column ``name`` decides which chunk a
    member ``own``s."""
    dealt = members.withColumn("own", F.pmod(F.xxhash64(name), F.col("chunks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return dealt.select(*keys, "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))


class KeyFilter:
    """Tells in tasks which keys may be in a table: a bitmap of fixed size,
    whatever the number of keys. All keys of the table pass; the more keys it
    has, the more others pass too, so a join must still follow."""

    BITS = 24

    def __init__(self, keys: DataFrame):
        """``keys`` has a long column ``key``."""
        bit = F.shiftrightunsigned("key", 64 - self.BITS)
        rows = keys.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"),
                           (bit == 0).alias("zero")).groupBy("part").agg(
            F.bitmap_construct_agg("bit").alias("bits"), F.max("zero").alias("zero")).collect()
        # values 1 to 32768 share the first part; 0 has a part of its own
        self.bitmap = np.zeros((1 << self.BITS) // 8 + 4096, dtype=np.uint8)
        self.zero = any(r["zero"] for r in rows)
        for r in rows:
            if r["part"] > 0:
                self.bitmap[(r["part"] - 1) * 4096:r["part"] * 4096] |= np.frombuffer(bytes(r["bits"]), dtype=np.uint8)

    def __call__(self, keys: pa.Array) -> pa.Array:
        bit = (keys.to_numpy().view(np.uint64) >> np.uint64(64 - self.BITS)).astype(np.int64)
        at = np.maximum(bit - 1, 0)
        return pa.array(np.where(bit == 0, self.zero, (self.bitmap[at >> 3] >> (at & 7) & 1).astype(bool)))
