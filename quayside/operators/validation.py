"""Blocking and advisory validation of change batches.

All checks of a batch come from one aggregate, so a batch is scanned once
however many rules there are; only the few aggregate values reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.rules import country_invalid
from quayside.schemas import ALLOWED_COUNTRIES

log = logging.getLogger(__name__)

# Blocking checks, in the order they are applied: (name, violation, message).
HARD_CHECKS = [
    ("party_key_null", "Hard validation failed: party_key is NULL"),
    ("source_updated_at_null", "Hard validation failed: source_updated_at is NULL"),
    ("ingested_before_source", "Hard validation failed: ingested_at < source_updated_at"),
]

NULL_NAME_LIMIT = 0.10


def _hard_violations() -> list[Column]:
    return [
        F.col("party_key").isNull(),
        F.col("source_updated_at").isNull(),
        F.col("ingested_at") < F.col("source_updated_at"),
    ]


def arrival_day(col: str = "ingested_at") -> Column:
    """Daily arrival batch of a row: the UTC day of its arrival time."""
    return F.to_date(F.col(col))


def hard_validation_by_batch(df: DataFrame, batch: Column | None = None) -> DataFrame:
    """First failing blocking check per batch: ``day, failed_check, message``
    (both NULL when the batch passes)."""
    batch = arrival_day() if batch is None else batch
    counts = df.groupBy(batch.alias("day")).agg(
        *[F.count_if(v).alias(name) for (name, _), v in zip(HARD_CHECKS, _hard_violations(), strict=True)]
    )
    failed = None
    message = None
    for name, text in HARD_CHECKS:
        failed = (F.when if failed is None else failed.when)(F.col(name) > 0, F.lit(name))
        message = (F.when if message is None else message.when)(F.col(name) > 0, F.lit(text))
    return counts.select("day", failed.alias("failed_check"), message.alias("message"))


def soft_validation_by_batch(
    df: DataFrame,
    batch: Column | None = None,
    null_name_limit: float = NULL_NAME_LIMIT,
    allowed: Sequence[str] = ALLOWED_COUNTRIES,
) -> DataFrame:
    """Advisory checks per batch: row count, share of NULL names (warning above
    the limit, the limit itself passes) and countries outside the set."""
    batch = arrival_day() if batch is None else batch
    agg = df.groupBy(batch.alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("name").isNull()).alias("_null_names"),
        F.count_if(country_invalid(allowed=allowed)).alias("invalid_country_count"),
    )
    ratio = F.try_divide(F.col("_null_names").cast("double"), F.col("row_count").cast("double"))
    return agg.select(
        "day",
        "row_count",
        ratio.alias("null_name_ratio"),
        (ratio > F.lit(null_name_limit)).alias("name_warning"),
        "invalid_country_count",
    )


def _batch_summary(df: DataFrame, allowed: Sequence[str]) -> dict:
    row = df.agg(
        *[F.count_if(v).alias(name) for (name, _), v in zip(HARD_CHECKS, _hard_violations(), strict=True)],
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("name").isNull()).alias("null_names"),
        F.count_if(country_invalid(allowed=allowed)).alias("invalid_countries"),
    ).first()
    return row.asDict()


def run_hard_validations(summary: dict) -> None:
    """Raise ``ValueError`` with the message of the first failing check."""
    for name, text in HARD_CHECKS:
        if summary[name] > 0:
            raise ValueError(text)


def run_soft_validations(summary: dict, null_name_limit: float = NULL_NAME_LIMIT) -> list[str]:
    """Warnings of the advisory checks; an empty batch skips the others."""
    warnings: list[str] = []
    rows = summary["rows"]
    if rows == 0:
        warnings.append("Soft validation warning: input is empty")
    else:
        ratio = summary["null_names"] / rows
        if ratio > null_name_limit:
            warnings.append(
                f"Soft validation warning: name NULL ratio {ratio:.4f} "
                f"({summary['null_names']} of {rows} rows)"
            )
        if summary["invalid_countries"] > 0:
            warnings.append(
                f"Soft validation warning: {summary['invalid_countries']} rows with invalid country"
            )
    for w in warnings:
        log.warning(w)
    return warnings


def validate(df: DataFrame, allowed: Sequence[str] = ALLOWED_COUNTRIES) -> DataFrame:
    """Blocking checks, then advisory warnings; returns the batch unchanged.

    Both groups of checks come from a single aggregate over the batch.
    """
    summary = _batch_summary(df, allowed)
    run_hard_validations(summary)
    run_soft_validations(summary)
    return df


def require_non_empty(df: DataFrame, what: str = "result") -> DataFrame:
    """Refuse to go on to a write with an empty result."""
    if df.isEmpty():
        raise RuntimeError(f"No rows to write: the prepared {what} is empty")
    return df
