"""Version order: which of several versions of a key is the current one.

A version is later when its business time is later; arrival time breaks ties;
then a soft delete wins over a live row; then the remaining columns ascending
by code point. Missing times sort last. With every column in the order, two
rows tied on all of it are identical, so the winner is well defined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class VersionOrder:
    """Columns deciding the order of versions of one key, first wins.

    ``newest_first``: later value first, NULLs last (times).
    ``true_first``: TRUE before FALSE before NULL (flags such as soft delete).
    ``ascending``: smaller value first, NULLs last (tie-break columns).
    """

    newest_first: Sequence[str] = ()
    true_first: Sequence[str] = ()
    ascending: Sequence[str] = ()
    extra: Sequence[Column] = field(default_factory=tuple)

    def columns(self) -> list[Column]:
        cols = [F.col(c).desc_nulls_last() for c in self.newest_first]
        cols += [F.col(c).desc_nulls_last() for c in self.true_first]
        cols += [F.col(c).asc_nulls_last() for c in self.ascending]
        cols += list(self.extra)
        return cols

    def referenced(self) -> list[str]:
        return [*self.newest_first, *self.true_first, *self.ascending]


# Version order of customer change rows.
CUSTOMER_VERSION_ORDER = VersionOrder(
    newest_first=("source_updated_at", "ingested_at"),
    true_first=("is_deleted",),
    ascending=("name", "dob", "country"),
)
