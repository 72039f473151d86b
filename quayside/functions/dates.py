"""Strict, non-failing parsing of dates and times held as text.

Spark's ``to_date`` raises under ANSI mode and its casts accept partial text
such as ``'2020'``. These helpers accept only the exact written form and give
NULL for anything else, so a bad value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.schemas import FEED_TIMESTAMP_FORMAT

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL."""
    t = _as_col(text)
    return F.when(t.rlike(_DATE_SHAPE), F.try_to_date(t))


def strict_timestamp(text: Column | str) -> Column:
    """A real time written exactly ``yyyy-MM-dd HH:mm:ss`` (UTC), else NULL."""
    t = _as_col(text)
    return F.when(
        t.rlike(_TIMESTAMP_SHAPE), F.try_to_timestamp(t, F.lit(FEED_TIMESTAMP_FORMAT))
    )


def iso_timestamp(text: Column | str) -> Column:
    """A full ISO-8601 date and time converted to UTC, else NULL; text without
    a zone is read as UTC.

    Relies on the session zone being UTC (see ``quayside.session``).
    """
    t = _as_col(text)
    return F.when(t.rlike(_ISO_SHAPE), F.try_to_timestamp(t))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.to_date(_as_col(ts))


def half_up_pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` rounded half up to two decimals.

    Computed on integers so that no binary rounding error moves a value that
    lies exactly on a half; NULL when the denominator is 0 or NULL.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    top = n * F.lit(20000) + d
    bottom = F.lit(2) * d
    scaled = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    return F.when(d > 0, scaled.cast("double") / F.lit(100.0))
