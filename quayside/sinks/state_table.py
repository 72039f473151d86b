"""A current-state table that takes small changes without being rewritten.

The table holds one row per key. Its data lie in segments: a base, and a
delta for every merge since the base was written. A merge writes its own rows
only. Reading puts base and deltas together: rows whose key no delta has pass
through, all others are settled per key.

A manifest names the segments that are valid. It is published in one step
after its data are complete, so a job that fails at any point leaves the old
table, and readers never see half a merge. When the deltas have grown to a
share of the base, one more merge folds them into a new base.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from quayside.functions.ordering import CUSTOMER_VERSION_ORDER, VersionOrder
from quayside.operators.dedup import latest_per_key
from quayside.operators.upsert import BROADCAST_MAX_KEYS, require_mergeable
from quayside.sinks.storage import last_name, publish_once, read_text

MAX_DELTAS = 20
MAX_DELTA_SHARE = 0.25


class MergeConflict(RuntimeError):
    """Another writer published a change first; nothing of this merge counts."""


@dataclass(frozen=True)
class Segment:
    """Rows written by one merge: ``replaces`` tells whether they win over
    stored rows in any case, or only when they come first in version order.
    Rows of a segment that ``removes`` stand for keys that are no longer there."""

    folder: str
    rows: int
    replaces: bool
    removes: bool = False


class StateTable:
    """The table in folder ``path``, absent until its first merge."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str] = ("party_key",),
                 order: VersionOrder = CUSTOMER_VERSION_ORDER):
        self.spark, self.path, self.schema, self.keys, self.order = spark, path.rstrip("/"), schema, list(keys), order

    def _manifest(self) -> dict:
        name = last_name(self.spark, f"{self.path}/manifests")
        return json.loads(read_text(self.spark, f"{self.path}/manifests/{name}")) if name else {
            "version": 0, "segments": [], "batches": {}}

    def _publish(self, manifest: dict, segments: list[Segment], batches: dict[str, int]) -> None:
        version = manifest["version"] + 1
        text = json.dumps({"version": version, "segments": [vars(s) for s in segments], "batches": batches})
        if not publish_once(self.spark, f"{self.path}/manifests/{version:012d}.json", text):
            raise MergeConflict(f"version {version} of {self.path} exists")

    def _write(self, rows: DataFrame, count: int | None = None) -> Segment:
        """Store rows in key order, so that a lookup skips most files."""
        folder = f"data-{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).repartitionByRange(*self.keys).sortWithinPartitions(*self.keys).write.parquet(
            f"{self.path}/{folder}")
        return Segment(folder, self._segment(folder).count() if count is None else count, True)

    def _segment(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")

    def exists(self) -> bool:
        return self._manifest()["version"] > 0

    def last_batch(self, writer: str) -> int:
        """The last batch that a writer merged, -1 before its first."""
        return self._manifest()["batches"].get(writer, -1)

    def merge(self, source: DataFrame, newer_only: bool = False, batch: tuple[str, int] | None = None) -> None:
        """Merge rows with distinct keys: new keys are added, rows of known
        ones replaced whole, or, with ``newer_only``, only by rows that come
        first in version order. No key goes.

        ``batch`` names a writer and its batch number; a batch that was merged
        already changes nothing. Raises ``MergeConflict`` if another writer was
        faster. ``source`` is read twice, so it should be a stored table.
        """
        self._add(source, batch, replaces=not newer_only)

    def remove(self, keys: DataFrame) -> None:
        """Take the rows of distinct keys out of the table. A later merge can bring a key back."""
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema if f.name not in self.keys]
        self._add(keys.select(*self.keys, *empty), None, replaces=True, removes=True)

    def _add(self, source: DataFrame, batch: tuple[str, int] | None, **kind: bool) -> None:
        manifest = self._manifest()
        if batch and batch[1] <= manifest["batches"].get(batch[0], -1):
            return
        check = require_mergeable(source, self.keys)
        segments = [Segment(**s) for s in manifest["segments"]]
        if not segments and kind.get("removes"):
            return
        if check.rows or not segments:
            segments.append(replace(self._write(source, check.rows), **kind))
        deltas = segments[1:]
        if len(deltas) > MAX_DELTAS or sum(s.rows for s in deltas) > MAX_DELTA_SHARE * segments[0].rows:
            segments = [self._write(self._merged(segments))]
        self._publish(manifest, segments, manifest["batches"] | (dict([batch]) if batch else {}))

    def read(self) -> DataFrame:
        """The table as it is now; later merges don't change what is returned."""
        return self._merged([Segment(**s) for s in self._manifest()["segments"]])

    def _merged(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        base, *deltas = segments
        stored = self._segment(base.folder)
        if not deltas:
            return stored
        changed = None
        for turn, delta in enumerate(deltas, 1):
            rows = self._segment(delta.folder).withColumns({"__turn": F.lit(turn), "__replaces": F.lit(delta.replaces), "__removed": F.lit(delta.removes)})
            changed = changed.unionByName(rows) if changed else rows
        keys = changed.select(*self.keys).distinct()
        if sum(d.rows for d in deltas) <= BROADCAST_MAX_KEYS:
            keys = F.broadcast(keys)
        touched = stored.join(keys, self.keys, "left_semi").withColumns({
            "__turn": F.lit(0), "__replaces": F.lit(True), "__removed": F.lit(False)})
        # rows from before the last replacing one no longer count
        last = F.max(F.when(F.col("__replaces"), F.col("__turn"))).over(Window.partitionBy(*self.keys))
        alive = touched.unionByName(changed).withColumn("__last", last).where("__last is null or __turn >= __last")
        settled = latest_per_key(alive, self.keys, self.order).where("not __removed").select(*self.schema.fieldNames())
        return stored.join(keys, self.keys, "left_anti").unionByName(settled)
