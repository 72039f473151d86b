"""Counts of reruns and replays, mergeable estimates, reports with a hot key,
CSV files and layers read as streams. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators import reports, sketches
from quayside.plans import jobs
from quayside.schemas import FEED_SCHEMA
from quayside.session import work_path
from quayside.sinks import writers
from quayside.sources import tables
from quayside.streaming import sinks

DAY = dt.date(2024, 5, 6)
CLIENTS = "client_id long, name string, country string, segment string, status string, balance double, updated_at timestamp"


def clients(spark, ids):
    return spark.createDataFrame([(i, "n", "US", None, "active", 1.0, dt.datetime(2024, 5, 5)) for i in ids], CLIENTS)


@pytest.fixture
def drops(spark):
    root = work_path(spark, "test-drops")
    clients(spark, [1, 2, 2, 3, None]).write.parquet(f"{root}/date={DAY}")
    return root


def test_estimates_do_not_depend_on_how_the_input_is_split(spark):
    rows = spark.range(60_000).select(
        F.col("id").cast("string").alias("party_key"),
        F.timestamp_seconds(F.lit(1_714_000_000) + F.col("id") % 3 * 86_400).alias("source_updated_at"))
    whole = sketches.approx_distinct_keys_by_day(rows.repartition(8)).collect()
    parts = [sketches.distinct_key_sketches(rows.where(F.col("party_key") % 2 == i)) for i in (0, 1)]
    assert whole == sketches.distinct_key_estimates(sketches.merge_sketches(*parts)).collect()
    assert whole == sketches.approx_distinct_keys_by_day(rows.coalesce(1)).collect()
    assert all(r["approx_distinct_keys"] == pytest.approx(20_000, rel=0.04) for r in whole)


def test_duplicate_details_with_hot_and_rare_keys(spark):
    keys = ["hot"] * 3000 + [f"k{i % 1500}" for i in range(2900)] + [None] * 5
    time = dt.datetime(2024, 5, 1)
    rows = [(k, str(i), None, time + dt.timedelta(hours=i % 7), time, False) for i, k in enumerate(keys)]
    raw = spark.createDataFrame(
        rows, "party_key string, name string, country string, source_updated_at timestamp, ingested_at timestamp, is_deleted boolean")
    got = reports.duplicate_details(raw).collect()
    copies = Counter(k for k in keys if k)
    assert sorted(r["name"] for r in got) == sorted(str(i) for i, k in enumerate(keys) if copies[k] > 1)
    assert all(r["record_count"] == copies[r["party_key"]] for r in got)
    assert got[0]["party_key"] == "hot" and got[0]["distinct_timestamps"] == 7


def test_day_without_a_drop_reports_the_rows_held(spark, drops):
    target = work_path(spark, "test-snapshots")
    first = jobs.daily_ingest(spark, drops, target, DAY, "r1", "t")
    assert (first.source_count, first.target_total_count) == (5, 5)
    none = jobs.daily_ingest(spark, drops, target, DAY + dt.timedelta(1), "r2", "t")
    assert (none.target, none.source_count, none.target_total_count) == (None, 0, 5)


def test_backfill_counts_start_from_the_rows_held(spark, drops):
    target = work_path(spark, "test-snapshots")
    held = clients(spark, [3, 8, 9]).withColumns(
        {"ingestion_date": F.when(F.col("client_id") < 9, str(DAY)).otherwise("2024-01-01"), "ingestion_ts": F.lit("t"), "run_id": F.lit("r0")})
    writers.write_partitioned(held, target)
    runs = spark.createDataFrame(
        [(f"r{i}", DAY + dt.timedelta(late), "prod", dt.datetime(2024, 5, 7, i)) for i, late in ((1, 1), (2, 0), (3, 0))],
        "run_id string, run_date date, environment string, requested_at timestamp")
    done = jobs.backfill(spark, runs, drops, target)
    counts = {r["run_id"]: (r["source_count"], r["target_total_count"]) for r in done.per_run.collect()}
    assert counts == {"r1": (0, 3), "r2": (3, 5), "r3": (3, 5)}
    assert done.target.count() == 5


def test_a_layer_is_followed_as_a_stream(spark):
    above, below, marks = (work_path(spark, f"test-{n}") for n in ("above", "below", "marks"))
    for ids in ([1, 2], [3]):
        clients(spark, ids).write.mode("append").parquet(above)
        sinks.run_available(tables.stream_table(spark, above), sinks.append_once(below), marks).awaitTermination()
    assert sorted(r["client_id"] for r in spark.read.parquet(below).collect()) == [1, 2, 3]


def test_rejected_deliveries_are_a_table(spark, tmp_path):
    header = ",".join(FEED_SCHEMA.fieldNames())
    good = "7,2024-01-01 00:00:00,Name,2002-09-15,UK,false,2024-01-01 00:07:56"
    # deliberately malformed record in two of three files
    rows = [(f, n, line) for f, last in (("a.csv", good), ("b.csv", "x,y"), ("c.csv", "x,y")) for n, line in enumerate((header, last), 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    load = jobs.bulk_ingest(spark, lines, str(tmp_path / "raw"), "load-1", 1)
    assert load.loaded.count() == 1
    assert {r["file_name"] for r in load.rejected_files.select("file_name").collect()} == {"b.csv", "c.csv"}
