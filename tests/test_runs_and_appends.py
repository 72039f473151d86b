"""Quality runs past their gate, appends that are run again, comparison of two
runs, compaction figures and bronze rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quayside.operators.reports import idempotency_diff
from quayside.plans import jobs
from quayside.schemas import CHANGE_SCHEMA, MESSAGE_SCHEMA
from quayside.session import checkpoint_root, work_path
from quayside.sinks import maintenance, writers
from quayside.sinks.storage import list_data_files
from quayside.sources.messages import conform_records

AS_OF, CHECKED = dt.date(2024, 4, 1), dt.datetime(2024, 4, 1)


def changes(spark, n, country="US"):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(str(i), at, "A", "1990-01-01", country, False, at) for i in range(n)], CHANGE_SCHEMA)


def test_a_clean_feed_passes_every_stage(spark):
    run = jobs.quality_run(spark, changes(spark, 5), work_path(spark, "run"), AS_OF, CHECKED).collect()
    assert [(r.stage, r.passed) for r in run] == [
        ("preflight_schema", True), ("expectation_gate", True), ("layers", True), ("reconciliation", True)]


def test_a_run_stops_at_the_first_failing_stage(spark):
    run = jobs.quality_run(spark, changes(spark, 5, "XX"), work_path(spark, "run"), AS_OF, CHECKED).collect()
    assert [(r.stage, r.passed) for r in run] == [("preflight_schema", True), ("expectation_gate", False)]
    run = jobs.quality_run(spark, changes(spark, 5).drop("dob"), work_path(spark, "run"), AS_OF, CHECKED).collect()
    assert [(r.stage, r.passed, r.detail) for r in run] == [("preflight_schema", False, "dob missing")]


def test_reconciliation_notices_a_lost_row(spark):
    root = work_path(spark, "run")
    jobs.write_layers(spark, changes(spark, 5), root, AS_OF, CHECKED)
    assert jobs.reconcile_layers(spark, changes(spark, 5), root)[1]
    assert jobs.reconcile_layers(spark, changes(spark, 6), root)[1:] == (False, "nothing_lost")


def test_an_append_run_again_replaces_its_load(spark):
    by_key, merged = work_path(spark, "by-key"), work_path(spark, "merged")
    for load, n in (("a", 10), ("b", 5), ("a", 10)):
        rows = changes(spark, n).repartition(6)
        writers.append_by_key(rows, by_key, load, 4, ["party_key"])
        writers.append_coalesced(rows, merged, load, 2)
    assert spark.read.parquet(by_key).count() == spark.read.parquet(merged).count() == 15
    assert len(list_data_files(spark, merged)) <= 4


def test_runs_are_compared_with_their_repeated_rows(spark):
    first = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    second = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "k string")
    assert sorted(idempotency_diff(first, second).collect()) == [("first_only", "a"), ("second_only", "c")]
    assert idempotency_diff(first, first).isEmpty()


def test_compaction_reports_what_it_did(spark):
    path = work_path(spark, "many")
    changes(spark, 40).repartition(8).write.parquet(path)
    done, again = maintenance.compact(spark, path), maintenance.compact(spark, path)
    report = maintenance.compaction_metrics(spark, [done, again]).drop("execution_time_ms").collect()
    size = sum(f.size for f in list_data_files(spark, path))
    assert report == [(path, 8, 1, size, 0), (path, 0, 0, 0, 1)] and spark.read.parquet(path).count() == 40


def test_bronze_rows_carry_their_arrival_time(spark):
    published = dt.datetime(2024, 1, 5)
    body = {"party_key": 7, "source_updated_at": "2024-01-01T05:30:00+05:30", "name": "A", "ingested_at": "2020-01-01T00:00:00Z"}
    messages = spark.createDataFrame(
        [(1, 0, None, published, json.dumps(body)), (2, 0, None, published, "{")], MESSAGE_SCHEMA)
    assert sorted(conform_records(messages).collect()) == [
        (1, "7", dt.datetime(2024, 1, 1), "A", None, None, None, published), (2, None, None, None, None, None, None, published)]


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://cluster:7077"

        def getConf(self):
            return {}

    class Session:
        sparkContext, conf = Context(), {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
