"""The current-state table, followed layers and daily lag: failures, restarts
and replays must leave whole results. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quayside.plans import jobs
from quayside.schemas import CHANGE_SCHEMA, MESSAGE_SCHEMA
from quayside.session import work_path
from quayside.sinks import state_table
from quayside.sinks.state_table import MergeConflict, StateTable
from quayside.sources import messages as msg
from quayside.streaming.daily_lag import DailyLag
from quayside.streaming.layer_log import QualityLayers

T = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
CHECKED = dt.datetime(2024, 4, 1)


def row(key, day, name="A"):
    return (key, T(day), name, "1990-01-01", "US", False, T(day))


def names(table):
    rows = [(r["party_key"], r["name"]) for r in table.read().collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_merges_equal_a_replay_in_memory(spark, monkeypatch):
    monkeypatch.setattr(state_table, "MAX_DELTAS", 3)
    rng, want = random.Random(2), {}
    table = StateTable(spark, work_path(spark, "state"), CHANGE_SCHEMA)
    assert not table.exists() and table.read().count() == 0
    for turn in range(9):
        batch = {k: row(str(k), rng.randint(1, 20), f"{turn}-{k}") for k in rng.sample(range(30), 25 if turn == 0 else 4)}
        newer = rng.random() < 0.6
        table.merge(spark.createDataFrame([*batch.values()], CHANGE_SCHEMA), newer_only=newer)
        for k, r in batch.items():
            old = want.get(k)
            if old is None or not newer or (r[1], [-ord(c) for c in r[2]]) > (old[1], [-ord(c) for c in old[2]]):
                want[k] = r
        assert names(table) == {str(k): r[2] for k, r in want.items()}


def test_a_merge_writes_its_own_rows_only(spark):
    table = StateTable(spark, work_path(spark, "state"), CHANGE_SCHEMA)
    table.merge(spark.createDataFrame([row(str(i), 1) for i in range(100)], CHANGE_SCHEMA))
    table.merge(spark.createDataFrame([row("5", 2, "B")], CHANGE_SCHEMA), batch=("s", 0))
    table.merge(spark.createDataFrame([row("5", 3, "C")], CHANGE_SCHEMA), batch=("s", 0))  # the batch again
    assert [s["rows"] for s in table._manifest()["segments"]] == [100, 1]
    assert names(table)["5"] == "B" and table.last_batch("s") == 0


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_a_failed_merge_leaves_the_old_table(spark, monkeypatch, step):
    table = StateTable(spark, work_path(spark, "state"), CHANGE_SCHEMA)
    table.merge(spark.createDataFrame([row("1", 1), row("2", 1)], CHANGE_SCHEMA))
    real = getattr(StateTable, step)

    def fails(*args):
        if step == "_write":
            real(*args)  # the rows are there, but nothing names them
        raise OSError("disk lost")

    change = spark.createDataFrame([row("1", 2, "B"), row("3", 2, "C")], CHANGE_SCHEMA)
    with monkeypatch.context() as patched:
        patched.setattr(StateTable, step, fails)
        with pytest.raises(OSError):
            table.merge(change)
    assert names(table) == {"1": "A", "2": "A"}
    table.merge(change)
    assert names(table) == {"1": "B", "2": "A", "3": "C"}


def test_a_bad_load_is_backed_out(spark):
    # the load of day 5 brought "new" and changed "1"; "2" had a later version, "old" no bad row
    history = [row("1", 1), row("1", 5, "bad"), row("new", 5, "bad"), row("2", 5, "bad"), row("2", 7, "C"), row("old", 2)]
    table = StateTable(spark, work_path(spark, "state"), CHANGE_SCHEMA)
    table.merge(spark.createDataFrame([history[i] for i in (1, 2, 4, 5)], CHANGE_SCHEMA))
    bad = F.to_date("ingested_at") == F.lit(dt.date(2024, 1, 5))
    for restored, removed in ((["1"], ["new"]), ([], [])):
        done = jobs.back_out_load(table, spark.createDataFrame(history, CHANGE_SCHEMA), bad)
        assert [r[0] for r in done.restored.collect()] == restored and [r[0] for r in done.removed.collect()] == removed
        assert names(table) == {"1": "A", "2": "C", "old": "A"}
    table.merge(spark.createDataFrame([row("new", 6, "D")], CHANGE_SCHEMA), newer_only=True)
    assert names(table)["new"] == "D"


def test_the_slower_of_two_writers_changes_nothing(spark, monkeypatch):
    table = StateTable(spark, work_path(spark, "state"), CHANGE_SCHEMA)
    table.merge(spark.createDataFrame([row("1", 1)], CHANGE_SCHEMA))
    stale = table._manifest()
    table.merge(spark.createDataFrame([row("1", 2, "B")], CHANGE_SCHEMA))
    monkeypatch.setattr(table, "_manifest", lambda: stale)
    with pytest.raises(MergeConflict):
        table.merge(spark.createDataFrame([row("1", 3, "C")], CHANGE_SCHEMA))
    monkeypatch.undo()
    assert names(table) == {"1": "B"}


def write_log(spark, bodies, per_file=3):
    """Message segments in their given order."""
    path = work_path(spark, "log")
    for first in range(0, len(bodies), per_file):
        rows = [(first + i, 0, None, published, json.dumps(body) if body else "{")
                for i, (published, body) in enumerate(bodies[first:first + per_file])]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return path


def body(i, country="US"):
    return {"party_key": str(i), "source_updated_at": f"2024-01-{i % 20 + 1:02d}T05:00:00Z", "name": "A", "dob": "1990-01-01",
            "country": country, "is_deleted": False, "ingested_at": "2024-02-01T00:00:00Z"}


def test_layers_catch_up_after_stops_and_late_starts(spark, monkeypatch):
    log = write_log(spark, [(T(25), body(i, "US" if i % 3 else "XX")) for i in range(9)] + [(T(25), None)])
    decoded = lambda: msg.decode_json_messages(msg.read_message_log(spark, log)).drop("is_malformed")
    chain = QualityLayers(spark, work_path(spark, "chain"), dt.date(2024, 4, 1), CHECKED)
    chain.update("gold")  # nothing above yet

    bronze, real = chain.layers["bronze"], type(chain.layers["bronze"]).append
    def stops(rows, batch):
        real(bronze, rows, batch)
        if batch == 1:
            raise RuntimeError("stopped after storing, before the checkpoint")
    monkeypatch.setattr(bronze, "append", stops)
    with pytest.raises(StreamingQueryException):
        chain.load(decoded())
    monkeypatch.undo()
    chain.update("enriched")
    assert chain.layers["enriched"].read().count() == 6
    chain.load(decoded())
    for name in ("enriched", "valid", "enriched", "quarantine", "valid", "gold", "gold"):
        chain.update(name)
    counts = {name: layer.read().count() for name, layer in chain.layers.items()}
    assert counts == {"bronze": 10, "enriched": 10, "quarantine": 4, "valid": 6, "gold": 6}
    assert sorted(r["msg_offset"] for r in chain.layers["gold"].read().collect()) == [1, 2, 4, 5, 7, 8]


@pytest.mark.parametrize("seed", [1, 2])
def test_lag_counts_every_message_in_any_order(spark, seed):
    rng = random.Random(seed)
    bodies = [(T(i % 20 + 1, rng.randint(0, 23)) + dt.timedelta(days=rng.choice([0, 0, 1, 1, 2, 4])), body(i)) for i in range(30)]
    want = {}
    for published, b in bodies:
        updated = dt.datetime.fromisoformat(b["source_updated_at"][:-1])
        own = want.setdefault(updated.date(), [0, []])
        if published >= dt.datetime.combine(updated.date(), dt.time()) + dt.timedelta(days=2):
            own[0] += 1
        else:
            own[1].append((published - updated).total_seconds())
    bodies += [(T(30), None), (T(3), {"party_key": "1"})]
    rng.shuffle(bodies)
    lags = DailyLag(spark, work_path(spark, "lag"))
    lags.load(msg.read_message_log(spark, write_log(spark, bodies, 8)), work_path(spark, "ck"))
    got = {r[0]: r[1:] for r in lags.read().collect()}
    assert got == {d: (len(on), late, pytest.approx(sum(on) / len(on)) if on else None, max(on, default=None))
                   for d, (late, on) in want.items()}
    # open days stay in the last batch only
    state = lags.stored.read().where("is_open").groupBy("batch", "update_date").count().where("count > 1")
    assert state.count() == 0
