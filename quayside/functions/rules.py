"""Named row rules of the customer quality model.

Two kinds of rule appear in the pipeline:

* *violations* tag a row with a reason and send it to quarantine; a reason is
  present only when its condition is TRUE, so a NULL country is never an
  invalid country;
* *expectations* state what must hold; a row passes only when the predicate
  is TRUE, so a NULL country fails ``valid_country``.

``as_of`` is the date treated as today; it defaults to the UTC clock so that
jobs can be replayed with a fixed value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.dates import strict_date
from quayside.schemas import ALLOWED_COUNTRIES

Rule = tuple[str, Column]


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return today_utc()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def country_allowed(country: str = "country", allowed: Sequence[str] = ALLOWED_COUNTRIES) -> Column:
    """TRUE for an allowed code, FALSE for another, NULL for a NULL country."""
    return F.col(country).isin(*allowed)


def country_invalid(country: str = "country", allowed: Sequence[str] = ALLOWED_COUNTRIES) -> Column:
    """TRUE only for a present country outside the allowed set (exact match)."""
    return F.col(country).isNotNull() & ~F.col(country).isin(*allowed)


def dob_date(dob: str = "dob") -> Column:
    return strict_date(dob)


def customer_violations(as_of: dt.date | str | None = None) -> list[Rule]:
    """Quarantine reasons, in the order they appear in ``dq_reasons``."""
    day = F.lit(as_date(as_of))
    return [
        ("party_key_null", F.col("party_key").isNull()),
        ("invalid_country", country_invalid()),
        ("source_updated_at_null", F.col("source_updated_at").isNull()),
        ("ingested_at_null", F.col("ingested_at").isNull()),
        ("dob_invalid_or_future", ~holds(dob_date() <= day)),
        ("name_null", F.col("name").isNull()),
    ]


def customer_expectations(as_of: dt.date | str | None = None) -> list[Rule]:
    """Warn-level expectations; each holds for a row only when TRUE."""
    day = F.lit(as_date(as_of))
    return [
        ("party_key_not_null", F.col("party_key").isNotNull()),
        ("valid_country", country_allowed()),
        ("source_updated_at_not_null", F.col("source_updated_at").isNotNull()),
        ("ingested_at_not_null", F.col("ingested_at").isNotNull()),
        ("dob_not_future", dob_date() <= day),
        ("name_not_null", F.col("name").isNotNull()),
    ]


def customer_drop_rules() -> list[Rule]:
    """Expectations whose failing rows are dropped before the curated layer."""
    return [
        ("party_key_not_null", F.col("party_key").isNotNull()),
        ("valid_country", country_allowed()),
    ]


def reasons_array(rules: Sequence[Rule]) -> Column:
    """Names of the rules whose condition is TRUE, in rule order."""
    tagged = [F.when(cond, F.lit(name)) for name, cond in rules]
    return F.array_compact(F.array(*tagged))


def holds(predicate: Column) -> Column:
    """TRUE when the predicate is TRUE; FALSE when it is FALSE or NULL."""
    return F.coalesce(predicate, F.lit(False))


def no_violation(rules: Sequence[Rule]) -> Column:
    """TRUE when no rule's condition is TRUE (the row is valid)."""
    any_true = None
    for _, cond in rules:
        c = holds(cond)
        any_true = c if any_true is None else any_true | c
    return ~any_true
