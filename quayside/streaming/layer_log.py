"""Stored layers that other streams follow.

A layer is a folder of batches and a log that names the valid one of each
batch number. A batch is published once, after its rows are complete. A batch
redone after a failure is either published by then and left alone, or its
first, unpublished rows are never read. The stream below reads the log, not
the data files, so it gets every row once, can stop and resume on its own,
and can start long after the layer above it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.operators import layers
from quayside.schemas import CHANGE_SCHEMA
from quayside.sinks.storage import path_exists, publish_once
from quayside.streaming.sinks import checkpoint_for, run_available

LOG_SCHEMA = "batch long, folder string"


class StoredLayer:
    """A layer in folder ``path``, written by one stream."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _entry(self, batch: int) -> str:
        return f"{self.path}/log/{batch:012d}.json"

    def append(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of a batch, unless this batch was published before."""
        if path_exists(self.spark, self._entry(batch)):
            return
        folder = f"batch-{batch}-{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/{folder}")
        publish_once(self.spark, self._entry(batch), json.dumps({"batch": batch, "folder": folder}))

    def _rows(self, log: DataFrame) -> DataFrame:
        folders = [r["folder"] for r in log.select("folder").collect()]  # a short name per batch
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """All published rows."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return self.spark.createDataFrame([], self.schema)
        return self._rows(self.spark.read.schema(LOG_SCHEMA).json(f"{self.path}/log"))

    def batch(self, number: int) -> DataFrame:
        """The rows of one batch, none if it was not published."""
        if not path_exists(self.spark, self._entry(number)):
            return self.spark.createDataFrame([], self.schema)
        return self._rows(self.spark.read.schema(LOG_SCHEMA).json(self._entry(number)))

    def follow(self, lower: StoredLayer, step: Callable[[DataFrame], DataFrame], checkpoint: str, batches: int = 8) -> None:
        """Bring the layer below up to date: ``step`` turns new rows of this
        layer into rows of ``lower``, up to ``batches`` stored batches at once."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return  # nothing was published yet
        log = self.spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", batches).json(f"{self.path}/log")
        run_available(log, lambda entries, batch: lower.append(step(self._rows(entries)), batch), checkpoint).awaitTermination()


class QualityLayers:
    """The five quality layers below ``root``, each with a stream of its own."""

    NAMES = ("bronze", "enriched", "quarantine", "valid", "gold")

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date, checked_at: dt.datetime, environment: str = "prod"):
        self.spark, self.root, self.environment = spark, root.rstrip("/"), environment
        tag = lambda rows: layers.tag_violations(rows, as_of, checked_at).drop("dob_date")
        gold = lambda rows: layers.project_curated(
            rows, ["msg_offset", "party_key", "name", "country", "dob", "source_updated_at", "ingested_at"])
        self.steps = {"enriched": ("bronze", tag), "quarantine": ("enriched", layers.route_quarantine),
                      "valid": ("enriched", layers.route_valid), "gold": ("valid", gold)}
        schemas = {"bronze": StructType().add("msg_offset", "long")}
        for field in CHANGE_SCHEMA:
            schemas["bronze"].add(field)
        for name, (upper, step) in self.steps.items():
            schemas[name] = step(spark.createDataFrame([], schemas[upper])).schema
        self.layers = {name: StoredLayer(spark, f"{self.root}/{name}", schemas[name]) for name in self.NAMES}

    def _checkpoint(self, name: str) -> str:
        return checkpoint_for(self.root, self.environment, name)

    def load(self, decoded: DataFrame) -> None:
        """Bring bronze up to date with a stream of decoded messages."""
        run_available(decoded, self.layers["bronze"].append, self._checkpoint("bronze")).awaitTermination()

    def update(self, name: str) -> None:
        """Bring one of the other layers up to date with the layer above it."""
        upper, step = self.steps[name]
        self.layers[upper].follow(self.layers[name], step, self._checkpoint(name))
