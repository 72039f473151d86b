"""Deduplication and validation on small hand-built batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.operators import dedup, validation
from quayside.schemas import CHANGE_SCHEMA


def ts(day: int, hh: int, mm: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hh, mm)


# Made-up versions of customers, one rule of the version order each.
CHANGES = [
    # Three versions out of order: the middle row is the newest.
    ("1", ts(11, 3), "Dana Old", None, "CA", False, ts(20, 0)),
    ("1", ts(14, 22), "Dana New", None, "UK", False, ts(15, 1)),
    ("1", ts(12, 6), "Dana Mid", None, "CA", True, ts(21, 0)),
    # Deleted last.
    ("2", ts(30, 1), None, "1950-11-30", "UK", True, ts(30, 2)),
    ("2", ts(29, 1), "Egil", "1950-11-30", "UK", False, ts(31, 2)),
    # Equal business times: the later arrival wins.
    ("3", ts(8, 0), "Fay", None, "IN", False, ts(9, 17)),
    ("3", ts(8, 0), "Faye", None, "IN", False, ts(9, 4)),
    # Tied on both times: the soft delete wins, then names ascending.
    ("4", ts(6, 0), "Zed", None, "CA", False, ts(6, 1)),
    ("4", ts(6, 0), "Amy", None, "CA", True, ts(6, 1)),
    ("4", ts(6, 0), "Abe", None, "CA", False, ts(6, 1)),
    # NULL business time loses to any set one; NULL keys form one group.
    ("5", None, "Late", None, "US", False, ts(9, 0)),
    ("5", ts(1, 0), "Early", None, "US", False, ts(1, 1)),
    (None, ts(1, 0), "Nobody", None, None, None, None),
    (None, ts(2, 0), "Nobody2", None, None, None, None),
]


@pytest.fixture
def changes(spark):
    return spark.createDataFrame(CHANGES, CHANGE_SCHEMA)


def winners(df):
    return {r["party_key"]: (r["name"], r["is_deleted"], r["ingested_at"]) for r in df.collect()}


def test_latest_per_key_picks_the_documented_winners(changes):
    got = winners(dedup.latest_per_key(changes))
    assert got["1"][0] == "Dana New"
    assert got["2"][1] is True  # a winning soft delete is kept as a row
    assert got["3"][2] == ts(9, 17)  # arrival time breaks the tie
    assert got["4"][0] == "Amy"
    assert got["5"][0] == "Early"
    assert got[None][0] == "Nobody2"
    assert len(got) == 6


def test_salted_and_hot_split_equal_single_pass(changes):
    one = sorted(map(tuple, dedup.latest_per_key(changes).collect()), key=repr)
    salted = sorted(map(tuple, dedup.latest_per_key_salted(changes, buckets=3).collect()), key=repr)
    split = sorted(map(tuple, dedup.latest_per_key_hot_split(changes, ["1", "4"]).collect()), key=repr)
    assert one == salted == split


def test_top1_is_trimmed_before_the_shuffle(changes):
    plan = dedup.latest_per_key(changes)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_current_state_and_lookup(changes):
    current = dedup.current_state(changes)
    assert current.filter(F.col("party_key").isNull()).count() == 0
    assert [r["party_key"] for r in dedup.soft_deleted(current).collect()] == ["2", "4"] or sorted(
        r["party_key"] for r in dedup.soft_deleted(current).collect()
    ) == ["2", "4"]
    assert dedup.lookup_key(changes, "3").count() == 1
    assert dedup.lookup_key(changes, " 3").count() == 0


VALIDATION_SCHEMA = "party_key string, source_updated_at timestamp, name string, country string, ingested_at timestamp"


def batch(spark, *changed):
    """Made-up clean rows, and one more per change with the given columns set."""
    clean = {"party_key": "c-7", "source_updated_at": ts(17, 6), "name": "Noor", "country": "CA", "ingested_at": ts(18, 0)}
    return spark.createDataFrame([tuple((clean | c).values()) for c in ({}, *changed)], VALIDATION_SCHEMA)


@pytest.mark.parametrize(("change", "message"), [
    ({"party_key": None}, "party_key"),
    ({"source_updated_at": None, "country": "??"}, "source_updated_at"),
    ({"ingested_at": ts(17, 5, 59)}, "ingested_at < source_updated_at"),
])
def test_hard_faults_stop_a_batch_before_any_warning(spark, caplog, change, message):
    with pytest.raises(ValueError, match=message):
        validation.validate(batch(spark, change))
    assert "Soft validation" not in caplog.text


@pytest.mark.parametrize("change", [{"ingested_at": ts(17, 6)}, {"ingested_at": None}, {"country": None}])
def test_borderline_rows_pass(spark, change):
    assert validation.validate(batch(spark, change)).count() == 2


def test_unknown_country_only_warns(spark, caplog):
    assert validation.validate(batch(spark, {"country": "uk"}, {"country": ""})).count() == 3
    assert "invalid country" in caplog.text


def test_empty_batch_passes(spark):
    assert validation.validate(batch(spark).limit(0)).count() == 0


def test_require_non_empty(spark):
    with pytest.raises(RuntimeError):
        validation.require_non_empty(spark.createDataFrame([], VALIDATION_SCHEMA))
