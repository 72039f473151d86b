"""Upserts, writers and maintenance: row laws and file layouts."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.operators import dedup, upsert
from quayside.operators.sketches import approx_distinct_keys_by_day, arrival_lag_quantiles, heavy_keys, merge_sketches, distinct_key_sketches
from quayside.schemas import CHANGE_SCHEMA
from quayside.session import work_path
from quayside.sinks import maintenance, writers
from quayside.sinks.storage import list_data_files
from quayside.sources.tables import read_named
from tests.helpers import scale_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def T(day, hh=0):
    return dt.datetime(2024, 1, day, hh)


def test_upsert_replaces_inserts_keeps_and_is_idempotent(spark):
    target = work_path(spark, "t")
    first = spark.createDataFrame(
        [("1", T(1), "Alice", None, "US", False, T(1)), ("2", T(1), "Bob", None, "IN", False, T(1))], CHANGE_SCHEMA
    )
    upsert.upsert(spark, first, target)
    batch = spark.createDataFrame(
        [("1", T(2), "Alice Smith", None, "US", False, T(2)), ("3", T(2), "Cy", None, "UK", True, T(2))],
        CHANGE_SCHEMA,
    )
    upsert.upsert(spark, batch, target)
    once = rows(spark.read.parquet(target))
    upsert.upsert(spark, batch, target)
    assert rows(spark.read.parquet(target)) == once
    names = {r[0]: r[2] for r in once}
    assert names == {"1": "Alice Smith", "2": "Bob", "3": "Cy"}


def test_newer_only_ignores_stale_versions(spark):
    target = work_path(spark, "t")
    upsert.upsert(spark, spark.createDataFrame([("1", T(5), "New", None, "US", False, T(5))], CHANGE_SCHEMA), target)
    stale = spark.createDataFrame([("1", T(2), "Old", None, "US", False, T(9))], CHANGE_SCHEMA)
    upsert.upsert(spark, stale, target, newer_only=True)
    assert spark.read.parquet(target).first()["name"] == "New"
    upsert.upsert(spark, stale, target)  # source wins by default
    assert spark.read.parquet(target).first()["name"] == "Old"


def test_upsert_refuses_null_or_repeated_keys(spark):
    target = work_path(spark, "t")
    dup = spark.createDataFrame([("1", T(1), "a", None, None, False, T(1))] * 2, CHANGE_SCHEMA)
    with pytest.raises(upsert.UpsertError):
        upsert.upsert(spark, dup, target)
    null = spark.createDataFrame([(None, T(1), "a", None, None, False, T(1))], CHANGE_SCHEMA)
    with pytest.raises(upsert.UpsertError):
        upsert.upsert(spark, null, target)


def test_upsert_partition_rewrites_only_the_touched_day(spark):
    target = work_path(spark, "snap")
    schema = "client_id bigint, name string, ingestion_date string"
    base = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "b", "2024-01-01"), (1, "c", "2024-01-02")], schema)
    upsert.upsert_partition(spark, base, target)
    before = {f.path: f.size for f in list_data_files(spark, target) if "2024-01-01" in f.path}
    upsert.upsert_partition(spark, spark.createDataFrame([(1, "z", "2024-01-02"), (3, "n", "2024-01-02")], schema), target)
    after = {f.path: f.size for f in list_data_files(spark, target) if "2024-01-01" in f.path}
    assert before == after
    got = rows(writers.read_partitioned(spark, target, base.schema))
    assert got == sorted([(1, "a", "2024-01-01"), (2, "b", "2024-01-01"), (1, "z", "2024-01-02"),
                          (3, "n", "2024-01-02")], key=repr)


@pytest.fixture(scope="module")
def feed_rows(spark):
    return read_named(spark, scale_dir("0.01"), "party_changes")


def _file_keys(path):
    out = []
    for f in sorted(list_data_files_local(path)):
        out.append(pq.read_table(f, columns=["party_key"]).column(0).to_pylist())
    return out


def list_data_files_local(path):
    import os

    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet") and not f.startswith(("_", ".")):
                yield os.path.join(root, f)


def test_append_balanced_even_files_and_rerun_replaces(spark, feed_rows):
    path = work_path(spark, "bal")
    writers.append_balanced(feed_rows, path, "load-1", 8)
    writers.append_balanced(feed_rows, path, "load-1", 8)
    counts = [pq.read_metadata(f).num_rows for f in list_data_files_local(path)]
    assert len(counts) == 8 and max(counts) - min(counts) <= 8
    assert spark.read.parquet(path).count() == feed_rows.count()


def test_append_by_key_puts_each_key_in_one_file(spark, feed_rows):
    path = work_path(spark, "bykey")
    writers.append_by_key(feed_rows, path, "load-1", 16, ["party_key"])
    seen = {}
    for i, keys in enumerate(_file_keys(path)):
        for k in set(keys):
            assert seen.setdefault(k, i) == i
    assert len(list(list_data_files_local(path))) <= 16


def test_cluster_by_key_gives_disjoint_sorted_ranges(spark, feed_rows):
    path = work_path(spark, "clustered")
    maintenance.cluster_by_key(feed_rows, path, "party_key", 8)
    ranges = []
    for keys in _file_keys(path):
        present = [k for k in keys if k is not None]
        assert keys == sorted(keys, key=lambda k: (k is not None, k or ""))
        if present:
            ranges.append((present[0], present[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo


def test_compaction_keeps_rows_and_reduces_files(spark, feed_rows):
    path = work_path(spark, "small")
    feed_rows.repartition(50).write.parquet(path)
    stats = maintenance.file_stats(spark, path).first()
    assert stats["file_count"] == 50
    result = maintenance.compact(spark, path)
    assert result.files_removed == 50
    assert result.files_added == max(1, math.ceil(stats["total_bytes"] / writers.TARGET_FILE_BYTES))
    assert rows(spark.read.parquet(path)) == rows(feed_rows)
    skipped = maintenance.compact_if_needed(spark, path, threshold=1000)
    assert not skipped.compacted


def test_write_target_size_small_table_is_one_file(spark, feed_rows):
    path = work_path(spark, "sized")
    assert writers.write_target_size(feed_rows, path) == 1
    assert len(list(list_data_files_local(path))) == 1


def test_sketches_within_bounds(spark, feed_rows):
    exact = {
        r[0]: r[1]
        for r in feed_rows.filter("party_key IS NOT NULL AND source_updated_at IS NOT NULL")
        .groupBy(F.to_date("source_updated_at")).agg(F.count_distinct("party_key")).collect()
    }
    approx = {r[0]: r[1] for r in approx_distinct_keys_by_day(feed_rows).collect()}
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (0 if n <= 100 else 0.05 * n)
    halves = merge_sketches(distinct_key_sketches(feed_rows.filter("ingested_at IS NULL OR hour(ingested_at) < 12")),
                            distinct_key_sketches(feed_rows.filter("hour(ingested_at) >= 12")))
    assert halves.count() == len(exact)
    heavy = {r[0]: r[1] for r in heavy_keys(feed_rows).collect()}
    n = feed_rows.count()
    true = {r[0]: r[1] for r in feed_rows.groupBy("party_key").count().collect() if r[0] is not None}
    assert {k for k, c in true.items() if c >= 0.01 * n} <= set(heavy)
    assert all(true[k] >= 0.009 * n and abs(heavy[k] - true[k]) <= 0.001 * n for k in heavy)
    assert "1000000007" in heavy


def test_lag_quantiles_rank_error(spark, feed_rows):
    q = {r["update_date"]: r for r in arrival_lag_quantiles(feed_rows).collect()}
    lags = {}
    for r in feed_rows.filter("ingested_at IS NOT NULL AND source_updated_at IS NOT NULL").select(
        F.to_date("source_updated_at").alias("d"),
        ((F.unix_micros("ingested_at") - F.unix_micros("source_updated_at")) / 1e6).alias("lag"),
    ).collect():
        lags.setdefault(r["d"], []).append(r["lag"])
    for day, values in lags.items():
        values.sort()
        n = len(values)
        assert q[day]["row_count"] == n
        for p, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = q[day][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 1 <= (p + 0.01) * n and hi + 1 >= (p - 0.01) * n


def test_latest_per_key_on_whole_feed_equals_salted(feed_rows):
    assert rows(dedup.latest_per_key(feed_rows)) == rows(dedup.latest_per_key_salted(feed_rows))
