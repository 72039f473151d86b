"""Latest version per key.

``row_number() == 1`` over a key window lets the optimizer insert a partial
top-1 (``WindowGroupLimit``) before the shuffle, so each task ships at most one
row per key it saw: a key holding a third of the feed costs one row per task
in the exchange, not a third of the data. The salted and hot-split variants
spread the sort of a hot key over many tasks as well; all three give the same
rows because the version order is total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.ordering import CUSTOMER_VERSION_ORDER, VersionOrder

_RN = "__version_rank"
_SALT = "__salt"


def _first_per_group(df: DataFrame, group: Sequence[str | Column], order: VersionOrder) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order.columns())
    return (
        df.withColumn(_RN, F.row_number().over(window))
        .filter(F.col(_RN) == 1)
        .drop(_RN)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("party_key",),
    order: VersionOrder = CUSTOMER_VERSION_ORDER,
) -> DataFrame:
    """One row per key: the first in version order. NULL keys form one group;
    a winning soft delete is kept as a row."""
    return _first_per_group(df, list(keys), order)


def salt_column(columns: Sequence[str], buckets: int) -> Column:
    """Deterministic bucket of a row from its content (no ``rand``), so a
    retried task puts every row in the same bucket again."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets))


def latest_per_key_salted(
    df: DataFrame,
    keys: Sequence[str] = ("party_key",),
    order: VersionOrder = CUSTOMER_VERSION_ORDER,
    buckets: int = 10,
) -> DataFrame:
    """Same rows as ``latest_per_key`` in two passes: first the winner per
    ``(key, salt)``, then the winner per key among at most ``buckets`` rows."""
    salted = df.withColumn(_SALT, salt_column(df.columns, buckets))
    first = _first_per_group(salted, [*keys, _SALT], order).drop(_SALT)
    return _first_per_group(first, list(keys), order)


def latest_per_key_hot_split(
    df: DataFrame,
    hot_keys: Sequence[str],
    key: str = "party_key",
    order: VersionOrder = CUSTOMER_VERSION_ORDER,
    buckets: int = 10,
) -> DataFrame:
    """Deduplicate listed hot keys apart from the rest and combine.

    The hot side goes through the salted two-pass plan; the cold side,
    including NULL keys, through the single pass.
    """
    is_hot = F.coalesce(F.col(key).isin(*hot_keys), F.lit(False))
    hot = latest_per_key_salted(df.filter(is_hot), [key], order, buckets)
    cold = latest_per_key(df.filter(~is_hot), [key], order)
    return hot.unionByName(cold)


def current_state(
    df: DataFrame,
    keys: Sequence[str] = ("party_key",),
    order: VersionOrder = CUSTOMER_VERSION_ORDER,
) -> DataFrame:
    """Current row per non-NULL key (rows without a key are not state)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return latest_per_key(df.filter(cond), keys, order)


def soft_deleted(current: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Keys whose current state is a soft delete."""
    return current.filter(F.col(flag))


def lookup_key(df: DataFrame, key_value: str, key: str = "party_key",
               order: VersionOrder = CUSTOMER_VERSION_ORDER) -> DataFrame:
    """Current state of one key; the key filter reaches the Parquet scan."""
    return latest_per_key(df.filter(F.col(key) == F.lit(key_value)), [key], order)
