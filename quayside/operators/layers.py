"""Quality layers: enriched rows tagged with reasons, then routed.

bronze -> enriched (all rows, with ``dob_date``, ``dq_reasons``,
``is_quarantined``, ``dq_checked_at``) -> quarantine (flagged rows) and valid
(unflagged rows) -> gold (valid projected). Every layer is a projection or a
filter of the previous one, so the whole chain runs in one stage with no
shuffle; the same functions serve batch and ``foreachBatch``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.rules import Rule, customer_violations, dob_date, reasons_array
from quayside.schemas import CHANGE_COLUMNS, GOLD_COLUMNS

HELPER_COLUMNS = ["dob_date", "dq_reasons", "is_quarantined", "dq_checked_at"]


def _time_literal(value: dt.datetime | Column | None) -> Column:
    if value is None:
        return F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    if isinstance(value, Column):
        return value.cast("timestamp")
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value).cast("timestamp")


def parse_date_safe(df: DataFrame, source: str = "dob", target: str = "dob_date") -> DataFrame:
    """Add a typed date that is NULL where the text is not a real
    ``yyyy-MM-dd`` date, without failing the job."""
    return df.withColumn(target, dob_date(source))


def tag_violations(
    df: DataFrame,
    as_of: dt.date | str | None = None,
    checked_at: dt.datetime | Column | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Enriched layer: every row kept, tagged with its violations.

    ``checked_at`` is one time for the whole batch (or a column for a
    per-row check clock); it defaults to now.
    """
    rules = list(rules) if rules is not None else customer_violations(as_of)
    return (
        parse_date_safe(df)
        .withColumn("dq_reasons", reasons_array(rules))
        .withColumn("is_quarantined", F.size("dq_reasons") > 0)
        .withColumn("dq_checked_at", _time_literal(checked_at))
    )


def route_quarantine(enriched: DataFrame) -> DataFrame:
    """Flagged rows with their reasons, without the parsed date."""
    return enriched.filter(F.col("is_quarantined")).drop("dob_date")


def route_valid(enriched: DataFrame) -> DataFrame:
    """Unflagged rows without the quality helper columns."""
    keep = [c for c in enriched.columns if c not in HELPER_COLUMNS]
    return enriched.filter(~F.col("is_quarantined")).select(*keep)


def project_curated(valid: DataFrame, columns: Sequence[str] = GOLD_COLUMNS) -> DataFrame:
    """Gold curated columns; no deduplication happens here."""
    return valid.select(*columns)


def build_layers(
    bronze: DataFrame,
    as_of: dt.date | str | None = None,
    checked_at: dt.datetime | Column | None = None,
) -> dict[str, DataFrame]:
    """The five layers keyed by their table names, in pipeline order."""
    enriched = tag_violations(bronze, as_of, checked_at)
    valid = route_valid(enriched)
    return {
        "bronze_raw_customers": bronze,
        "silver_customers_enriched": enriched,
        "silver_customers_valid": valid,
        "silver_customers_quarantine": route_quarantine(enriched),
        "gold_customer_curated": project_curated(valid),
    }


def gold_rows(df: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Gold layer of a change batch (valid rows projected, not deduplicated)."""
    return project_curated(route_valid(tag_violations(df, as_of, dt.datetime(1970, 1, 1))))


def change_columns(df: DataFrame) -> DataFrame:
    return df.select(*CHANGE_COLUMNS)
