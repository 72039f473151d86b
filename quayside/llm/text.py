"""Word expressions shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Number of words; 0 for a null text."""
    return texts.map(lambda t: len(t.encode().split()) if t else 0).astype("int64")


def spaced(text: Column) -> Column:
    """The text with every gap character as a space; empty for a null text."""
    out = F.coalesce(text, F.lit(""))
    for gap in "\t\n\x0b\x0c\r":
        out = F.replace(out, F.lit(gap), F.lit(" "))
    return out
