"""Quality layers and expectation suite on hand-built batches."""

from __future__ import annotations

import datetime as dt

from quayside.functions.dates import strict_date
from quayside.functions.rules import customer_violations
from quayside.operators import expectations as ex
from quayside.operators import layers, reports

NOW = dt.datetime(2024, 1, 10, 12, 0)
AS_OF = dt.date(2024, 4, 1)
BRONZE = "party_key string, source_updated_at timestamp, name string, dob string, country string, ingested_at timestamp"


# Made-up customers: how many rows there are of each kind, and their reasons.
KINDS = [
    (7, ("k{i}", NOW, "Ines", "1971-12-03", "CA", NOW), []),
    (3, (None, NOW, "Tomas", "1971-12-03", "IN", NOW), ["party_key_null"]),
    (2, ("x{i}", NOW, "Mara", "2031-06-30", "UK", NOW), ["dob_invalid_or_future"]),
    (4, ("y{i}", NOW, None, "1971-12-03", "FR", NOW), ["invalid_country", "name_null"]),
]


def mixed_rows(spark):
    rows = [tuple(v.format(i=i) if isinstance(v, str) else v for v in row) for n, row, _ in KINDS for i in range(n)]
    return spark.createDataFrame(rows, BRONZE)


def test_layers_split_rows_by_their_reasons(spark):
    built = layers.build_layers(mixed_rows(spark), AS_OF, NOW)
    assert [rows.count() for rows in built.values()] == [16, 16, 7, 9, 7]
    assert "dob_date" not in built["silver_customers_quarantine"].columns
    assert built["silver_customers_valid"].columns == mixed_rows(spark).columns
    assert all(reports.layer_invariants(built).first())


def test_a_lost_valid_row_breaks_the_split(spark):
    built = layers.build_layers(mixed_rows(spark), AS_OF, NOW)
    built["silver_customers_valid"] = built["silver_customers_valid"].where("party_key != 'k3'")
    laws = reports.layer_invariants(built).first()
    assert (laws["bronze_equals_enriched"], laws["split_complete"], laws["gold_within_valid"]) == (True, False, False)


def test_rejection_shares_can_sum_past_100(spark):
    enriched = layers.tag_violations(mixed_rows(spark), AS_OF, NOW)
    names = [n for n, _ in customer_violations(AS_OF)]
    got = {r["reason"]: r["pct_of_rejections"] for r in reports.rejection_breakdown(enriched, names).collect()}
    assert got == {"name_null": 44.44, "invalid_country": 44.44, "party_key_null": 33.33, "dob_invalid_or_future": 22.22}
    assert reports.rejection_trend(enriched).first()["rejection_rate_pct"] == 56.25


def test_histogram_and_reconciliation(spark):
    hist = {(r[0], r[1], r[2]) for r in reports.duplicate_histogram(mixed_rows(spark)).collect()}
    assert hist == {(1, 13, 13), (3, 1, 3)}
    assert tuple(reports.reconcile_counts(mixed_rows(spark), AS_OF).first())[:4] == (16, 13, 7, 6)
    assert reports.duplicate_keys(layers.gold_rows(mixed_rows(spark), AS_OF)).count() == 0


def test_reasons_keep_rule_order_and_null_country_is_valid(spark):
    df = spark.createDataFrame([(None, None, None, "1990-02-30", "us", None)], BRONZE)
    row = layers.tag_violations(df, AS_OF, NOW).first()
    assert row["dq_reasons"] == ["party_key_null", "invalid_country", "source_updated_at_null",
                                 "ingested_at_null", "dob_invalid_or_future", "name_null"]
    ok = spark.createDataFrame([("1", NOW, "A", "2024-04-01", None, NOW)], BRONZE)
    assert layers.tag_violations(ok, AS_OF, NOW).first()["dq_reasons"] == []


SUITE = "party_key string, source_updated_at string, name string, dob string, country string"


def test_suite_names_each_failed_expectation(spark):
    # made up: a clean pair of customers, then one fault at a time
    clean = [("p", "2024-02-29T00:00:01", "Olga", "1944-02-29", "IN"), ("q", "2024-02-29T00:00:01", "Pim", None, "CA")]
    assert ex.run_suite(spark.createDataFrame(clean, SUITE), AS_OF).failed == []
    faults = {"unique(party_key)": clean[0], "in_set(country)": ("r", "t", "Rui", None, "ca"),
              "not_null(party_key)": (None, "t", "Sol", None, "UK")}
    for name, row in faults.items():
        result = ex.run_suite(spark.createDataFrame([*clean, row], SUITE), AS_OF)
        assert not result.success
        assert name in result.failed


def test_exactly_ninety_percent_names_passes(spark):
    rows = [(str(i), "t", None if i < 7 else "A", None, "US") for i in range(70)]
    df = spark.createDataFrame(rows, SUITE)
    assert ex.expect_mostly_not_null(df, "name", 0.90).first()["success"]
    rows[7] = ("7", "t", None, None, "US")
    df = spark.createDataFrame(rows, SUITE)
    assert not ex.expect_mostly_not_null(df, "name", 0.90).first()["success"]


def test_between_is_skipped_without_the_column(spark):
    df = spark.createDataFrame([("1",)], "party_key string")
    assert ex.expect_between(df, "dob", dt.date(1900, 1, 1), AS_OF).count() == 0


def test_drop_counts_violations_while_filtering(spark):
    from quayside.functions.rules import customer_drop_rules

    df = spark.createDataFrame(
        [("1", None, "A", None, "US", None), (None, None, "B", None, "US", None), ("3", None, "C", None, None, None)],
        BRONZE,
    )
    kept, obs = ex.expect_drop(df, customer_drop_rules())
    assert [r["party_key"] for r in kept.collect()] == ["1"]
    assert obs.get == {"rows": 3, "party_key_not_null": 1, "valid_country": 1}


def test_dates_are_cast_without_a_formatter(spark):
    texts = {"2024-02-29": True, "2023-02-29": False, "2024-13-01": False, "2024-01-01\n": False, " 2024-01-01": False, "2024-1-1": False}
    rows = spark.createDataFrame([(t,) for t in texts], "dob string").withColumn("day", strict_date("dob"))
    assert {r["dob"]: r["day"] is not None for r in rows.collect()} == texts
    assert "yyyy-MM-dd" not in str(strict_date("dob"))


def test_birth_date_rule_parses_the_date_once(spark):
    rule = dict(customer_violations("2024-04-01"))["dob_invalid_or_future"]
    rows = spark.createDataFrame([("2024-04-01",), ("2024-04-02",), ("2023-02-29",), (None,)], "dob string")
    assert [r[0] for r in rows.select(rule).collect()] == [False, True, True, True]
    assert str(rule).count("try_to_date") == 1
