"""``foreachBatch`` sinks: gate, layers, upsert and append-once."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import dedup, layers
from quayside.operators.expectations import customer_suite_rows
from quayside.schemas import CHANGE_COLUMNS
from quayside.session import materialize
from quayside.sinks.state_table import StateTable
from quayside.sinks.writers import replace_partition

log = logging.getLogger(__name__)

BATCH_COL = "batch_id"


class BatchRejected(RuntimeError):
    """A micro-batch failed its expectations; nothing of it was written."""


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``batch_id=<id>``; writing the same id
    again replaces that batch's rows, also by none."""
    replace_partition(df, path, BATCH_COL, batch_id)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of all written batches, without the batch id."""
    from quayside.sinks.storage import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BATCH_COL)


def _read_batch(like: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The stored rows of one micro-batch, with the columns of ``like``."""
    return like.sparkSession.read.schema(like.schema).parquet(f"{path}/{BATCH_COL}={batch_id}")


def append_once(path: str) -> Callable[[DataFrame, int], None]:
    """Sink appending each non-empty batch exactly once per batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch_once(batch, path, batch_id)

    return sink


def append_parts(path: str, aggregate: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Sink storing an aggregate of each batch, once per batch id. For groups
    that grow with the stream: a batch writes its own groups only and no state
    is held in memory. Readers combine the parts."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(aggregate(batch), path, batch_id)

    return sink


def gate(path: str, as_of: dt.date, mostly: float = 0.90) -> Callable[[DataFrame, int], None]:
    """Sink writing a batch whole only if it passes the customer suite.

    A failing batch raises ``BatchRejected`` naming the batch and the failed
    checks, which stops the query; restarting from the checkpoint retries that
    batch. Empty batches are skipped. Only the suite's aggregate rows reach
    the driver.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            rows = customer_suite_rows(batch, as_of, mostly).collect()
            failed = [f"{r['expectation']}({r['column']})" for r in rows if not r["success"]]
            if failed:
                raise BatchRejected(f"batch {batch_id} failed expectations: {', '.join(failed)}")
            write_batch_once(batch, path, batch_id)
        finally:
            batch.unpersist()

    return sink


def layer_writer(root: str, as_of: dt.date, clock: Callable[[], dt.datetime] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """Sink keeping the five layers current from decoded bronze batches.

    ``dq_checked_at`` is taken once per batch. Each layer is derived from the
    written batch of the layer above it, so a message is decoded once and the
    rules are evaluated once per row.
    """
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    root = root.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        checked = now()
        write_batch_once(batch, f"{root}/bronze_raw_customers", batch_id)
        bronze = _read_batch(batch, f"{root}/bronze_raw_customers", batch_id)
        enriched = layers.tag_violations(bronze, as_of, checked).drop("dob_date")
        write_batch_once(enriched, f"{root}/silver_customers_enriched", batch_id)
        stored = _read_batch(enriched, f"{root}/silver_customers_enriched", batch_id)
        write_batch_once(layers.route_quarantine(stored), f"{root}/silver_customers_quarantine", batch_id)
        valid = layers.route_valid(stored)
        write_batch_once(valid, f"{root}/silver_customers_valid", batch_id)
        gold = layers.project_curated(valid, ["msg_offset", "party_key", "name", "country", "dob",
                                              "source_updated_at", "ingested_at"])
        write_batch_once(gold, f"{root}/gold_customer_curated", batch_id)

    return sink


def newer_state(target: StateTable, writer: str = "stream") -> Callable[[DataFrame, int], None]:
    """Sink merging each batch into a current-state table: the batch's first
    row per key replaces the stored row only when it is later in version
    order; new keys are inserted. Replays and late, stale versions change
    nothing, whatever the batch boundaries. A batch writes its own rows only,
    and one that was merged before a restart is skipped."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= target.last_batch(writer):
            return
        rows = batch.filter(F.col("party_key").isNotNull()).select(*CHANGE_COLUMNS)
        winners = materialize(dedup.latest_per_key(rows, ["party_key"]), "batch-winners")
        target.merge(winners, newer_only=True, batch=(writer, batch_id))

    return sink


def replace_table(path: str) -> Callable[[DataFrame, int], None]:
    """Sink for a complete-mode aggregate: each batch's full result replaces
    the table."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return sink


def run_available(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start a query that drains the input available now, then stops.

    Starting does not block; call ``awaitTermination`` to wait. A later run
    with the same checkpoint resumes where this one ended.
    """
    writer = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def checkpoint_for(root: str, environment: str, job: str) -> str:
    """Checkpoint folder of a job in an environment (one per pair)."""
    return f"{root.rstrip('/')}/checkpoints/{environment}/{job}"
