"""Streams against batch results, replays and a restart from a checkpoint.

The message log is made up for the test: small Parquet segments written in
offset order, one segment per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quayside.operators import dedup
from quayside.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA, MESSAGE_SCHEMA
from quayside.session import work_path
from quayside.sinks.state_table import StateTable
from quayside.sinks.storage import list_data_files
from quayside.sources import messages as msg
from quayside.streaming import aggregates, sinks
from quayside.streaming.daily_lag import DailyLag

AS_OF = dt.date(2024, 4, 1)


def message(offset, key, day, name="A", country="US", deleted=False):
    body = {"party_key": key, "source_updated_at": f"2024-01-{day:02d}T00:00:00Z", "name": name,
            "dob": "1990-01-01", "country": country, "is_deleted": deleted,
            "ingested_at": f"2024-01-{day:02d}T01:00:00Z"}
    return (offset, offset % 2, key, dt.datetime(2024, 1, day, 2), json.dumps(body))


SEGMENTS = [
    [message(0, "1", 1), message(1, "2", 1), message(2, "3", 2, country="XX")],
    [message(3, "1", 3, name="B"), message(4, "2", 1, name="Old"), (5, 1, None, dt.datetime(2024, 1, 3), "{bad")],
    [message(6, "3", 5, deleted=True), message(3 + 4, "1", 2, name="Stale")],
]


def write_log(spark, segments=SEGMENTS):
    path = work_path(spark, "log")
    os.makedirs(path)
    for i, seg in enumerate(segments):
        tmp = work_path(spark, "seg")
        spark.createDataFrame(seg, MESSAGE_SCHEMA).coalesce(1).write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        target = os.path.join(path, f"segment-{i:04d}.parquet")
        os.replace(os.path.join(tmp, f), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return path


def all_messages(spark):
    return spark.createDataFrame([m for seg in SEGMENTS for m in seg], MESSAGE_SCHEMA)


def decoded_stream(spark, log):
    return msg.decode_json_messages(msg.read_message_log(spark, log)).drop("is_malformed")


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_layers_stream_equals_batch_and_replay_adds_nothing(spark):
    log = write_log(spark)
    root = work_path(spark, "layers")
    sink = sinks.layer_writer(root, AS_OF, lambda: dt.datetime(2024, 4, 1))
    sinks.run_available(decoded_stream(spark, log), sink, work_path(spark, "ck")).awaitTermination()
    enriched = spark.read.parquet(f"{root}/silver_customers_enriched")
    assert enriched.count() == 8
    batch_zero = msg.decode_json_messages(
        spark.createDataFrame(SEGMENTS[0], MESSAGE_SCHEMA)).drop("is_malformed")
    sink(batch_zero, 0)  # a retried batch replaces its own rows
    for layer in ("bronze_raw_customers", "silver_customers_enriched"):
        assert spark.read.parquet(f"{root}/{layer}").count() == 8
    valid = spark.read.parquet(f"{root}/silver_customers_valid").count()
    quarantined = spark.read.parquet(f"{root}/silver_customers_quarantine").count()
    assert valid + quarantined == 8 and quarantined == 2


def test_layers_of_a_batch_come_from_one_evaluation(spark):
    root = work_path(spark, "layers")
    rows = spark.createDataFrame([(i, str(i)) for i in range(4)], "msg_offset long, party_key string")
    once = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()  # another value whenever it is computed
    batch = rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in CHANGE_SCHEMA
                               if f.name not in ("party_key", "name")]).withColumn("name", once())
    sinks.layer_writer(root, AS_OF)(batch, 0)
    names = [sorted_rows(spark.read.parquet(f"{root}/{layer}").select("msg_offset", "name"))
             for layer in ("bronze_raw_customers", "silver_customers_enriched", "silver_customers_quarantine")]
    assert len(names[0]) == 4 and names[0] == names[1] == names[2]


def test_sums_of_days_take_one_file_a_batch(spark):
    lags = DailyLag(spark, work_path(spark, "lag"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would merge small results by itself
    try:
        lags.load(msg.read_message_log(spark, write_log(spark)), work_path(spark, "ck"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(list_data_files(spark, lags.stored.path)) == len(SEGMENTS)
    assert {str(r["update_date"]): r["on_time_count"] for r in lags.read().collect()} == {
        "2024-01-01": 3, "2024-01-02": 2, "2024-01-03": 1, "2024-01-05": 1}


def test_upsert_stream_keeps_newest_whatever_the_batches(spark):
    log = write_log(spark)
    target = StateTable(spark, work_path(spark, "state"), CHANGE_SCHEMA)
    sinks.run_available(decoded_stream(spark, log), sinks.newer_state(target), work_path(spark, "ck")).awaitTermination()
    streamed = sorted_rows(target.read())
    batch = msg.decode_json_messages(all_messages(spark)).select(*CHANGE_COLUMNS)
    assert streamed == sorted_rows(dedup.current_state(batch))
    assert {r[0]: r[2] for r in streamed}["1"] == "B"


def test_gate_stops_at_the_first_failing_batch(spark):
    log = write_log(spark)
    out = work_path(spark, "gated")
    query = sinks.run_available(decoded_stream(spark, log), sinks.gate(out, AS_OF), work_path(spark, "ck"))
    try:
        query.awaitTermination()
        raised = False
    except StreamingQueryException as exc:
        raised = "batch 0 failed" in str(exc)
    assert raised
    assert not os.path.exists(out)


def test_restart_from_checkpoint_writes_each_message_once(spark):
    log = write_log(spark)
    out = work_path(spark, "bronze")
    checkpoint = sinks.checkpoint_for(work_path(spark, "ck"), "dev", "bronze")
    sink = sinks.append_once(out)
    state = {"crashed": False}

    def crash_once(batch, batch_id):
        sink(batch, batch_id)
        if batch_id == 1 and not state["crashed"]:
            state["crashed"] = True
            raise RuntimeError("stop after writing batch 1")

    try:
        sinks.run_available(decoded_stream(spark, log), crash_once, checkpoint).awaitTermination()
    except StreamingQueryException:
        pass
    sinks.run_available(decoded_stream(spark, log), sink, checkpoint).awaitTermination()
    offsets = [r[0] for r in spark.read.parquet(out).select("msg_offset").collect()]
    assert sorted(offsets) == list(range(8))


def test_streaming_aggregates_equal_batch(spark):
    log = write_log(spark)
    out = work_path(spark, "rules")
    counts = aggregates.rule_counts(decoded_stream(spark, log), AS_OF)
    sinks.run_available(counts, sinks.replace_table(out), work_path(spark, "ck"), "complete").awaitTermination()
    streamed = sorted_rows(aggregates.rule_metrics_rows(spark.read.parquet(out), AS_OF))
    batch = msg.decode_json_messages(all_messages(spark))
    assert streamed == sorted_rows(aggregates.rule_metrics_rows(aggregates.rule_counts(batch, AS_OF), AS_OF))
    firsts = work_path(spark, "firsts")
    sinks.run_available(aggregates.first_copies(msg.read_message_log(spark, log)), sinks.replace_table(firsts),
                        work_path(spark, "ck2"), "complete").awaitTermination()
    assert spark.read.parquet(firsts).count() == 8


def test_a_backlog_is_drained_in_no_more_than_the_given_batches(spark):
    log = write_log(spark, [[message(i, str(i), 1)] for i in range(7)])
    batches = []
    stream = msg.read_message_log(spark, log, max_batches=3)
    sink = lambda batch, _: batches.append([r[0] for r in batch.select("msg_offset").collect()])
    sinks.run_available(stream, sink, work_path(spark, "ck")).awaitTermination()
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(7))


def test_copies_are_counted_over_stored_parts(spark):
    # made-up messages: the first body comes again in its own batch and in a later one
    bodies = [[(3, "a"), (1, "a"), (2, "b")], [(0, "b"), (4, "a"), (5, "a ")]]
    log = write_log(spark, [[(i, 0, None, dt.datetime(2024, 1, 1), v) for i, v in seg] for seg in bodies])
    out = work_path(spark, "parts")
    sink = sinks.append_parts(out, aggregates.first_copies)
    sinks.run_available(msg.read_message_log(spark, log), sink, work_path(spark, "ck")).awaitTermination()
    sink(spark.createDataFrame([(i, 0, None, None, v) for i, v in bodies[1]], MESSAGE_SCHEMA), 1)  # a batch redone
    parts = sinks.read_batches(spark, out, "value string, first_offset bigint, copies bigint")
    assert sorted_rows(aggregates.combined_copies(parts).select("value", "first_offset", "copies")) == [
        ("a ", 5, 1), ("a", 1, 3), ("b", 0, 2)]
