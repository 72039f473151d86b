"""CSV lines and JSON messages checked against independent Python parsers
(the standard ``csv`` and ``json`` modules) on whole tables, plus made-up
defective lines and messages."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from quayside.functions import json_messages as jm
from quayside.sources import messages
from quayside.sources.tables import read_named
from tests.helpers import odd_dir, scale_dir

FIELDS = ["party_key", "source_updated_at", "name", "dob", "country", "is_deleted", "ingested_at"]


def _time(text):
    try:
        if len(text) != 19:
            return None
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _date(text):
    try:
        if len(text) != 10:
            return None
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def python_reason(line: str):
    """Brute-force classification of one data line."""
    if line.count('"') % 2:
        return "field_count"
    try:
        rows = list(csv.reader([line], strict=True))
    except csv.Error:
        return "field_count"
    if len(rows) != 1 or len(rows[0]) != 7:
        return "field_count"
    values = rows[0]
    for name, value in zip(FIELDS, values, strict=True):
        if value == "":
            continue
        if name in ("source_updated_at", "ingested_at") and _time(value) is None:
            return "bad_value"
        if name == "dob" and _date(value) is None:
            return "bad_value"
        if name == "is_deleted" and value not in ("true", "false"):
            return "bad_value"
    return None


# Made up for the test: defective delivery lines of each kind.
ODD_LINES = [
    ("f.csv", 1, ",".join(FIELDS)),
    ("f.csv", 2, '1,2024-01-01 00:00:00,"Doe, Jane",1990-01-01,US,false,2024-01-01 00:00:01'),
    ("f.csv", 3, '2,2024-01-01 00:00:00,"Unclosed,1990-01-01,US,false,2024-01-01 00:00:01'),
    ("f.csv", 4, "3,2024-01-01 00:00:00,Ann,1990-01-01,US,false"),
    ("f.csv", 5, "4,2024-01-01 00:00:00,Ann,1990-01-01,US,false,2024-01-01 00:00:01,extra"),
    ("f.csv", 6, "5,2024-02-30 25:61:00,Ann,1990-01-01,US,false,2024-01-01 00:00:01"),
    ("f.csv", 7, "6,2024-01-01 00:00:00,Ann,1990-01-01,US,Y,2024-01-01 00:00:01"),
    ("f.csv", 8, '7,,"Say ""hi""",,,,'),
    ("f.csv", 9, ""),
]


def tables_for(where: str) -> str:
    return odd_dir() if where == "odd" else scale_dir(where)


def python_decode(value: str):
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    key = obj.get("party_key")
    if isinstance(key, bool):
        key = "true" if key else "false"
    elif isinstance(key, (int, float)):
        key = str(key)
    deleted = obj.get("is_deleted")
    return {"party_key": key, "name": obj.get("name"), "country": obj.get("country"),
            "is_deleted": deleted if isinstance(deleted, bool) else None}


@pytest.mark.parametrize("where", ["0.01", "odd"])
def test_message_decoding_matches_python_json(spark, where):
    table = read_named(spark, tables_for(where), "party_messages")
    values = {r["msg_offset"]: r["value"] for r in table.select("msg_offset", "value").collect()}
    for r in messages.decode_json_messages(table).collect():
        want = python_decode(values[r["msg_offset"]])
        assert r["is_malformed"] == (want is None)
        if want is not None:
            for k, v in want.items():
                assert r[k] == v, (k, values[r["msg_offset"]])


def test_message_times_convert_to_utc(spark):
    # Made up for the test: messages with a zone offset, no zone and a bad time.
    rows = [
        (1, '{"party_key": 7, "source_updated_at": "2024-01-01T19:42:59+05:30", "ingested_at": "2024-01-01T10:00:00"}'),
        (2, '{"party_key": "x", "source_updated_at": "not a time", "is_deleted": "true"}'),
        (3, "{party_key: 1}"),
    ]
    df = spark.createDataFrame(rows, "msg_offset bigint, value string")
    got = {r["msg_offset"]: r for r in messages.decode_json_messages(df).collect()}
    assert got[1]["party_key"] == "7"
    assert got[1]["source_updated_at"] == dt.datetime(2024, 1, 1, 14, 12, 59)
    assert got[1]["ingested_at"] == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert got[2]["source_updated_at"] is None and got[2]["is_deleted"] is None
    assert got[3]["is_malformed"] and got[3]["party_key"] is None


def test_decode_report_counts(spark):
    # Made up for the test: one replay, one numeric key, one missing field.
    full = '{"party_key": "1", "source_updated_at": null, "name": null, "dob": null, "country": null, "is_deleted": null, "ingested_at": null}'
    rows = [
        (1, 0, full),
        (2, 1, full),
        (3, 0, full.replace('"party_key": "1"', '"party_key": 1')),
        (4, 0, '{"party_key": "2"}'),
        (5, 1, "not json"),
    ]
    df = spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, value string")
    got = {r["msg_partition"]: tuple(r)[1:] for r in messages.message_decode_report(df).collect()}
    assert got == {0: (3, 0, 1, 1, 0), 1: (2, 1, 0, 0, 1)}


@pytest.mark.parametrize("where", ["0.01", "odd"])
def test_decode_report_matches_python_json(spark, where):
    table = read_named(spark, tables_for(where), "party_messages")
    rows = table.select("msg_offset", "msg_partition", "value").collect()
    first: dict[str, int] = {}
    for r in rows:
        first[r["value"]] = min(first.get(r["value"], r["msg_offset"]), r["msg_offset"])
    want: dict[int, list[int]] = {}
    for r in rows:
        counts = want.setdefault(r["msg_partition"], [0, 0, 0, 0, 0])
        counts[0] += 1
        try:
            obj = json.loads(r["value"])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            counts[1] += 1
        else:
            counts[2] += int(any(f not in obj for f in FIELDS))
            key = obj.get("party_key")
            counts[3] += int(isinstance(key, (int, float)) and not isinstance(key, bool))
        counts[4] += int(r["msg_offset"] > first[r["value"]])
    got = {r["msg_partition"]: list(r)[1:] for r in messages.message_decode_report(table).collect()}
    assert got == want


def test_message_is_parsed_once_and_only_whole_objects_count(spark):
    # values made up for the test
    good = ['{"party_key": 7, "is_deleted": "yes", "name": "A"}', ' {"name": "A", "party_key": "7"}\n', '{"party_key":"7","name":"A","x":[{}]}']
    bad = ['{"party_key": "7"} x', '{"party_key": "7"},{}', '{"party_key": "7"}{}', '[{"party_key": "7"}]', "{'party_key': '7'}",
           '{"party_key": NaN}', '{"party_key": "7"', '{"name":"\\q}', "", None]
    values = spark.createDataFrame([(v,) for v in good + bad], "value string")
    parsed = jm.with_parsed(values)
    rows = {r["value"]: r for r in parsed.select("value", "is_malformed", *jm.change_fields()).collect()}
    assert all(not rows[v]["is_malformed"] and (rows[v]["party_key"], rows[v]["name"], rows[v]["is_deleted"]) == ("7", "A", None) for v in good)
    assert all(rows[v]["is_malformed"] and rows[v]["party_key"] is None for v in bad)
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_text_that_closes_a_list_is_no_message(spark):
    value = '{"name": "A"}],[{"name": "B"}'  # made up for the test
    row = jm.with_parsed(spark.createDataFrame([(value,)], "value string")).select("is_malformed", jm.is_malformed(F.col("value")).alias("m")).first()
    assert row["is_malformed"] and row["m"]
