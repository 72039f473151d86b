"""Expectations evaluated as Spark aggregates.

Each expectation yields ``element_count``, ``unexpected_count`` and
``success``. NULLs are ignored by the value expectations (unique, in-set,
between); bounds are inclusive; a share rule passes when the passing share is
at least ``mostly`` or nothing is evaluated. Only aggregate rows ever reach
the driver, never batch rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayside.functions.dates import strict_date
from quayside.functions.rules import Rule, as_date, holds
from quayside.schemas import ALLOWED_COUNTRIES

RESULT_COLUMNS = ["column", "element_count", "unexpected_count", "success"]


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def _share_at_least(passing: Column, total: Column, mostly: float) -> Column:
    """``passing / total >= mostly`` in exact integer arithmetic."""
    scale = 10_000
    need = int(Decimal(str(mostly)) * scale)
    return (total == 0) | (passing * F.lit(scale) >= total * F.lit(need))


def expect_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """No NULL in each column; one result row per column."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_u{i}") for i, c in enumerate(columns)],
    )
    return agg.select(
        _rows(
            [
                F.struct(
                    F.lit(c).alias("column"),
                    F.col("_n").alias("element_count"),
                    F.col(f"_u{i}").alias("unexpected_count"),
                    (F.col(f"_u{i}") == 0).alias("success"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )


def expect_unique(df: DataFrame, column: str, batch: Column | None = None) -> DataFrame:
    """Non-NULL values unique within each batch; every copy of a repeated
    value is unexpected.

    Two aggregation levels: counts per (batch, value), partially aggregated
    before the shuffle so a hot value costs one row per task, then per batch.
    """
    group = [batch.alias("day")] if batch is not None else []
    per_value = df.groupBy(*group, F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    present = F.col("_v").isNotNull()
    out_group = ["day"] if batch is not None else []
    agg = per_value.groupBy(*out_group).agg(
        F.coalesce(F.sum(F.when(present, F.col("_c"))), F.lit(0)).cast("long").alias("element_count"),
        F.coalesce(F.sum(F.when(present & (F.col("_c") > 1), F.col("_c"))), F.lit(0))
        .cast("long")
        .alias("unexpected_count"),
    )
    result = agg.withColumn("success", F.col("unexpected_count") == 0)
    if batch is None:
        result = result.select(F.lit(column).alias("column"), *RESULT_COLUMNS[1:])
    return result


def expect_in_set(df: DataFrame, column: str, values: Sequence[str] = ALLOWED_COUNTRIES) -> DataFrame:
    """Non-NULL values within the set, compared exactly."""
    c = F.col(column)
    agg = df.agg(
        F.count(c).alias("element_count"),
        F.count_if(c.isNotNull() & ~c.isin(*values)).alias("unexpected_count"),
    )
    return agg.select(
        F.lit(column).alias("column"),
        "element_count",
        "unexpected_count",
        (F.col("unexpected_count") == 0).alias("success"),
    )


def expect_between(
    df: DataFrame,
    column: str,
    low: dt.date | str,
    high: dt.date | str,
    parse: Callable[[Column], Column] = strict_date,
) -> DataFrame:
    """Non-NULL values that parse and lie in ``[low, high]``; text that does
    not parse is unexpected. Skipped (no row) when the column is absent."""
    if column not in df.columns:
        return df.sparkSession.createDataFrame(
            [], "column string, element_count bigint, unexpected_count bigint, success boolean"
        )
    c = F.col(column)
    value = parse(c)
    inside = value.between(F.lit(as_date(low)), F.lit(as_date(high)))
    agg = df.agg(
        F.count(c).alias("element_count"),
        F.count_if(c.isNotNull() & ~holds(inside)).alias("unexpected_count"),
    )
    return agg.select(
        F.lit(column).alias("column"),
        "element_count",
        "unexpected_count",
        (F.col("unexpected_count") == 0).alias("success"),
    )


def expect_mostly_not_null(
    df: DataFrame, column: str, mostly: float, batch: Column | None = None
) -> DataFrame:
    """At least ``mostly`` of the rows have a value (per batch when given)."""
    group = [batch.alias("day")] if batch is not None else []
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(F.col(column).isNull()).alias("unexpected_count"),
    )
    success = _share_at_least(
        F.col("element_count") - F.col("unexpected_count"), F.col("element_count"), mostly
    )
    head = ["day"] if batch is not None else [F.lit(column).alias("column")]
    return agg.select(*head, "element_count", "unexpected_count", success.alias("success"))


@dataclass
class SuiteResult:
    """Outcome of an expectation suite on one batch."""

    success: bool
    results: DataFrame
    failed: list[str]


def customer_suite_rows(df: DataFrame, as_of: dt.date | str | None = None, mostly: float = 0.90) -> DataFrame:
    """The customer suite, one row per expectation:
    ``seq, expectation, column, unexpected_count, success``.

    One aggregate evaluates every row rule; uniqueness adds one grouping.
    """
    day = as_date(as_of)
    has_dob = "dob" in df.columns
    key = F.col("party_key")
    country = F.col("country")
    dob_text = F.col("dob") if has_dob else F.lit(None).cast("string")
    dob_ok = holds(strict_date(dob_text).between(F.lit(dt.date(1900, 1, 1)), F.lit(day)))
    single = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(key.isNull()).alias("key_null"),
        F.count_if(country.isNotNull() & ~country.isin(*ALLOWED_COUNTRIES)).alias("bad_country"),
        F.count_if(F.col("source_updated_at").isNull()).alias("time_null"),
        F.count_if(dob_text.isNotNull() & ~dob_ok).alias("bad_dob"),
        F.count_if(F.col("name").isNull()).alias("name_null"),
    )
    dup = (
        df.filter(key.isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("long").alias("dups"))
    )
    both = single.crossJoin(dup)

    def row(seq: int, name: str, column: str, unexpected: str, success: Column) -> Column:
        return F.struct(
            F.lit(seq).alias("seq"),
            F.lit(name).alias("expectation"),
            F.lit(column).alias("column"),
            F.col(unexpected).cast("long").alias("unexpected_count"),
            success.alias("success"),
        )

    rows = [
        row(1, "not_null", "party_key", "key_null", F.col("key_null") == 0),
        row(2, "unique", "party_key", "dups", F.col("dups") == 0),
        row(3, "in_set", "country", "bad_country", F.col("bad_country") == 0),
        row(4, "not_null", "source_updated_at", "time_null", F.col("time_null") == 0),
    ]
    if has_dob:
        rows.append(row(5, "between", "dob", "bad_dob", F.col("bad_dob") == 0))
    rows.append(
        row(
            6,
            "not_null",
            "name",
            "name_null",
            _share_at_least(F.col("n") - F.col("name_null"), F.col("n"), mostly),
        )
    )
    return both.select(_rows(rows))


def run_suite(df: DataFrame, as_of: dt.date | str | None = None, mostly: float = 0.90) -> SuiteResult:
    """Evaluate the customer suite; overall success only if all succeed."""
    results = customer_suite_rows(df, as_of, mostly)
    collected = results.collect()  # at most six aggregate rows
    failed = [f"{r['expectation']}({r['column']})" for r in collected if not r["success"]]
    return SuiteResult(success=not failed, results=results, failed=failed)


def expect_warn(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Passing and failing row counts per named rule; rows are not touched.

    A row passes only when the predicate is TRUE.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(holds(pred)).alias(f"_p{i}") for i, (_, pred) in enumerate(rules)],
    )
    return agg.select(
        _rows(
            [
                F.struct(
                    F.lit(name).alias("rule"),
                    F.col(f"_p{i}").alias("passed_count"),
                    (F.col("_n") - F.col(f"_p{i}")).alias("failed_count"),
                )
                for i, (name, _) in enumerate(rules)
            ]
        )
    )


def expect_drop(df: DataFrame, rules: Sequence[Rule], name: str = "expect_drop") -> tuple[DataFrame, Observation]:
    """Keep rows for which every rule holds; count violations per rule.

    The counts are gathered by ``observe`` while the kept rows are written,
    with no separate pass; read them from the observation after the action.
    """
    observation = Observation(name)
    observed = df.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~holds(pred)).alias(rule) for rule, pred in rules],
    )
    keep = None
    for _, pred in rules:
        keep = holds(pred) if keep is None else keep & holds(pred)
    return observed.filter(keep), observation


def expect_fail_by_batch(df: DataFrame, rule: Rule, batch: Column) -> DataFrame:
    """Per batch: rows, violations of a must-hold rule and whether the batch
    may be written (no violation at all)."""
    _, pred = rule
    agg = df.groupBy(batch.alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~holds(pred)).alias("violation_count"),
    )
    return agg.withColumn("written", F.col("violation_count") == 0)
