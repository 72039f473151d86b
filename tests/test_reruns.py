"""Reruns and maintenance must neither lose rows nor leave old ones behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.dates import iso_timestamp
from quayside.functions.json_messages import is_malformed
from quayside.plans import jobs
from quayside.sinks import maintenance, writers

HEADER = "party_key,source_updated_at,name,dob,country,is_deleted,ingested_at"


def test_rerun_with_the_bad_line_corrected_empties_quarantine(spark, tmp_path):
    # made up: the second line has an impossible hour first
    def load(hour: str):
        lines = [HEADER, f"k,2024-01-05 {hour}:00:00,Una,,CA,false,2024-01-06 00:00:00"]
        table = spark.createDataFrame([("party_delta_2024-01-05_1.csv", i + 1, v) for i, v in enumerate(lines)],
                                      "file_name string, line_no long, line string")
        return jobs.csv_quarantine_load(spark, table, str(tmp_path / "raw"), str(tmp_path / "bad"), "load-a")

    assert load("31").count() == 1
    assert load("21").count() == 0
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 1


def test_compaction_keeps_partitions_and_later_appends(spark, tmp_path):
    path = str(tmp_path / "raw")
    for load in ("007", "2024-01-05"):
        writers.append_balanced(spark.range(100), path, load, 5)
    result = maintenance.compact(spark, path)
    assert (result.files_removed, result.files_added) == (10, 2)
    writers.append_balanced(spark.range(40), path, "007", 2)
    rows = spark.read.schema("id long, load_id string").parquet(path).groupBy("load_id").count().collect()
    assert {tuple(r) for r in rows} == {("007", 40), ("2024-01-05", 100)}


def test_only_full_times_and_whole_objects_decode(spark):
    times = ["2024", "2024-1-5 3:04", "T10:00", "2024-01-05T03:04:05Z", "2024-01-05T08:34:05+05:30", "2024-01-05 03:04:05"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(iso_timestamp("t").cast("string").alias("t"))
    assert [r["t"] for r in df.collect()] == [None] * 3 + ["2024-01-05 03:04:05"] * 3
    values = ['{"party_key":"1"} x', "{'party_key':'1'}", '{"a":1},{"b":2}', "[1]", '{"party_key":"1"}', ' {"a":{"b":[1]}} ']
    bad = spark.createDataFrame([(v,) for v in values], "v string").select(is_malformed(F.col("v")).alias("bad"))
    assert [r["bad"] for r in bad.collect()] == [True] * 4 + [False] * 2


def test_only_runs_that_reconcile_are_published(spark, tmp_path):
    # made up: the second day lacks the ids of most rows, the third has no drop
    at = dt.datetime(2024, 1, 1)
    row = lambda i, day: (i, f"n{i}", "US", "retail", "active", 1.0, at, dt.date(2024, 1, day))
    drops = spark.createDataFrame([row(i, 1) for i in range(5)] + [row(None, 2), row(1, 2)], "client_id long, name string, country string, "
                                  "segment string, status string, balance double, updated_at timestamp, date date")
    drops.write.partitionBy("date").parquet(str(tmp_path / "drops"))
    runs = spark.createDataFrame(
        [(f"r{i}", dt.date(2024, 1, d), "prod", at + dt.timedelta(hours=i)) for i, d in enumerate((2, 1, 3, 1))],
        "run_id string, run_date date, environment string, requested_at timestamp")
    want = [("r0", "failed", 2, 1, 0), ("r1", "published", 5, 5, 5), ("r2", "no_data", 0, 0, 5), ("r3", "published", 5, 5, 5)]
    run = lambda: [(r["run_id"], r["status"], r["source_count"], r["staged_count"], r["target_total_count"]) for r in jobs.reconciled_runs(
        spark, runs, str(tmp_path / "drops"), str(tmp_path / "published"), str(tmp_path / "log")).orderBy("run_id").collect()]
    assert run() == want
    assert {r[4] for r in run()} == {5}  # again: nothing is added
    assert spark.read.parquet(str(tmp_path / "published")).count() == 5
