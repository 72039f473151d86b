"""Tables addressed by name and the jobs that change them: reruns load, release
and publish nothing twice, and failed runs change nothing. All rows and file
contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quayside.functions.ordering import VersionOrder
from quayside.operators import layers
from quayside.plans import deliveries
from quayside.plans.deliveries import deliveries_to_current
from quayside.plans.publishing import load_and_publish
from quayside.plans.quarantine import held_back, replay_quarantine
from quayside.schemas import CHANGE_SCHEMA, FEED_HEADER
from quayside.session import work_path
from quayside.sinks.named_tables import LoadTable, replace_table, upsert_table
from quayside.sinks.state_table import StateTable


@pytest.fixture
def database(spark):
    home = work_path(spark, "database")
    name = "db_" + home.rsplit("-", 1)[1]
    spark.sql(f"create database {name} location '{home}'")
    return name


def record(key, day, name="A"):
    return f'{key},2024-01-{day:02d} 05:00:00,"{name}",1990-01-01,US,false,2024-01-{day:02d} 06:00:00'


def put(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("\n".join([FEED_HEADER, *lines, ""]))


def stored(spark, table):
    return sorted((r["party_key"], r["name"]) for r in spark.table(table).collect())


def test_deliveries_reach_the_current_state_once(spark, database, tmp_path):
    folder, raw, current = str(tmp_path / "landing"), f"{database}.raw", f"{database}.current"
    put(folder, "day 1+%20.csv", record("1", 1), record("2", 3, 'B, ""x""'), "", record("", 9))
    put(folder, "bad.csv", record("3", 1), record("4", 2)[:-20])
    done = deliveries_to_current(spark, folder, raw, current)
    assert [r[0] for r in done.rejected_files.collect()] == ["bad.csv"]
    assert stored(spark, current) == [("1", "A"), ("2", 'B, "x"')]
    before = spark.table(raw).count(), spark.table(current).inputFiles()
    deliveries_to_current(spark, folder, raw, current)
    assert (spark.table(raw).count(), spark.table(current).inputFiles()) == before == (3, before[1])

    put(folder, "day2.csv", record("1", 2, "C"), record("2", 2, "older"))
    put(folder, "bad.csv", record("3", 1))  # delivered again, now whole
    deliveries_to_current(spark, folder, raw, current)
    assert stored(spark, current) == [("1", "C"), ("2", 'B, "x"'), ("3", "A")]
    assert spark.table(raw).count() == 6 and spark.table(f"{raw}_files").count() == 3


@pytest.mark.parametrize("step", ["raw rows", "current state"])
def test_a_failed_run_can_be_repeated(spark, database, tmp_path, monkeypatch, step):
    folder, raw, current = str(tmp_path / "landing"), f"{database}.raw", f"{database}.current"
    put(folder, "a.csv", record("1", 1))
    deliveries_to_current(spark, folder, raw, current)
    put(folder, "b.csv", record("2", 1))
    add = LoadTable.add

    def fails(self, *args):
        if step == "current state" or self.name != raw:
            return add(self, *args)
        raise OSError("disk lost")

    def merge_fails(*args, **kwargs):
        raise OSError("disk lost")

    with monkeypatch.context() as patched:
        patched.setattr(LoadTable, "add", fails)
        patched.setattr(deliveries, "upsert_table", merge_fails)
        with pytest.raises(OSError):
            deliveries_to_current(spark, folder, raw, current)
    assert stored(spark, current) == [("1", "A")]
    deliveries_to_current(spark, folder, raw, current)
    assert stored(spark, current) == stored(spark, raw) == [("1", "A"), ("2", "A")]


def test_nothing_is_written_when_no_file_loads(spark, database, tmp_path):
    put(str(tmp_path), "bad.csv", "1,2")
    with pytest.raises(RuntimeError, match="No rows"):
        deliveries_to_current(spark, str(tmp_path), f"{database}.raw", f"{database}.current")
    assert spark.catalog.listTables(database) == []


def test_a_table_is_replaced_by_a_result_that_reads_it(spark, database):
    name = f"{database}.numbers"
    replace_table(spark.range(3), name)
    replace_table(spark.table(name).selectExpr("id + 1 as id"), name)
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2, 3]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_table(spark.table(name).selectExpr("id div (id - 3) as id"), name)
    with pytest.raises(ValueError, match="other columns"):
        replace_table(spark.range(3).withColumnRenamed("id", "n"), name)
    assert spark.table(name).count() == 3


def test_upserts_match_columns_by_name(spark, database):
    name, order = f"{database}.states", VersionOrder(newest_first=("at",))
    upsert_table(spark.createDataFrame([("a", 1), ("b", 5)], "k string, at int"), name, ["k"], order=order)
    upsert_table(spark.createDataFrame([(2, "a"), (2, "b"), (1, "c")], "at int, k string"), name, ["k"], True, order)
    assert sorted(spark.table(name).collect()) == [("a", 2), ("b", 5), ("c", 1)]


def test_repaired_rows_are_released_once(spark, database):
    def change(key, country="US", dob="1990-01-31"):
        return (key, dt.datetime(2024, 1, 1), "A", dob, country, False, dt.datetime(2024, 1, 2))

    rows = [change("fine"), change("a", " us "), change("a", " us "), change("b", dob="01/31/1990"), change("c", "us", "02/30/1990"),
            change("d", "usa"), change(None, "uk"), change("e", dob="12/31/2024")]
    enriched = layers.tag_violations(spark.createDataFrame(rows, CHANGE_SCHEMA), dt.date(2024, 4, 1))
    quarantine, valid, everything = (f"{database}.{n}" for n in ("quarantine", "valid", "everything"))
    replace_table(held_back(enriched), quarantine)
    replace_table(layers.route_valid(enriched), valid)
    for _ in range(2):
        held = replay_quarantine(spark, quarantine, valid, everything, dt.date(2024, 4, 1))
        assert sorted((str(r.party_key), r.country, r.dob, r.dq_reasons) for r in held.collect()) == [
            ("None", "UK", "1990-01-31", ["party_key_null"]), ("a", "US", "1990-01-31", []), ("a", "US", "1990-01-31", []),
            ("b", "US", "1990-01-31", []), ("c", "US", "02/30/1990", ["dob_invalid_or_future"]),
            ("d", "USA", "1990-01-31", ["invalid_country"]), ("e", "US", "2024-12-31", ["dob_invalid_or_future"])]
        assert [k for k, _ in stored(spark, everything)] == ["a", "a", "b", "fine"]


def test_each_load_publishes_its_changes_once(spark, monkeypatch):
    def change(key, day, name="A", deleted=False, arrived=None):
        return (key, dt.datetime(2024, 1, day), name, None, "US", deleted, dt.datetime(2024, 1, arrived or day))

    target, log = StateTable(spark, work_path(spark, "state"), CHANGE_SCHEMA), work_path(spark, "changes")
    target.merge(spark.createDataFrame([change("old", 1), change("same", 1)], CHANGE_SCHEMA))
    feed = [change("old", 2, deleted=True), change("old", 3, "B"), change("same", 3), change("new", 2, deleted=True),
            change("new", 1, "late", arrived=4)]
    want = [("new", 2, "created", "A"), ("old", 2, "deleted", "A"), ("old", 3, "restored", "B")]

    def published(rows):
        found = load_and_publish(spark.createDataFrame(rows, CHANGE_SCHEMA), target, log).collect()
        return sorted((r.party_key, r.load_date.day, r.change, r["name"]) for r in found)

    with monkeypatch.context() as patched:
        patched.setattr(StateTable, "_publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            published(feed)
    assert published(feed) == published(feed) == want
    assert published([*feed, change("old", 5, "C")]) == [*want, ("old", 5, "updated", "C")]
