"""Streaming aggregates kept in the state store: rule metrics, rejection
counts and replay detection. Each is an ordinary ``groupBy`` on a streaming
DataFrame; the state store holds the running counts between batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import half_up_pct
from quayside.functions.rules import customer_expectations, customer_violations, holds, reasons_array


def rule_counts(decoded: DataFrame, as_of: dt.date) -> DataFrame:
    """Running pass counts per rule and the running row count."""
    rules = customer_expectations(as_of)
    return decoded.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(holds(pred)).alias(name) for name, pred in rules],
    )


def rule_metrics_rows(counts: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per rule: passed and failed counts (batch form of the state)."""
    names = [name for name, _ in customer_expectations(as_of)]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("rule"),
                        F.col(n).alias("passed_count"),
                        (F.col("rows") - F.col(n)).alias("failed_count"),
                    )
                    for n in names
                ]
            )
        )
    )


def rejection_counts(decoded: DataFrame, as_of: dt.date) -> DataFrame:
    """Running count of quarantined rows and of each reason among them."""
    rules = customer_violations(as_of)
    reasons = reasons_array(rules)
    return decoded.select(reasons.alias("r")).agg(
        F.count_if(F.size("r") > 0).alias("quarantined"),
        *[F.count_if(F.array_contains("r", name)).alias(name) for name, _ in rules],
    )


def rejection_rows(counts: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per reason that occurs, with its share of quarantined rows."""
    names = [name for name, _ in customer_violations(as_of)]
    rows = counts.select(
        "quarantined",
        F.inline(F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).alias("violation_count")) for n in names])),
    )
    return rows.filter(F.col("violation_count") > 0).select(
        "reason",
        "violation_count",
        half_up_pct(F.col("violation_count"), F.col("quarantined")).alias("pct_of_rejections"),
    )


def first_copies(messages: DataFrame) -> DataFrame:
    """Per distinct message body: the smallest offset and the copy count.
    Independent of batch boundaries and arrival order."""
    return messages.groupBy("value").agg(
        F.min("msg_offset").alias("first_offset"),
        F.count(F.lit(1)).alias("copies"),
    )


def combined_copies(parts: DataFrame) -> DataFrame:
    """``first_copies`` of all messages from those of parts of them."""
    return parts.groupBy("value").agg(F.min("first_offset").alias("first_offset"), F.sum("copies").alias("copies"))
