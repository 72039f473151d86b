"""Daily client drops stored as ``<root>/date=<yyyy-MM-dd>/`` folders."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quayside.schemas import SNAPSHOT_SCHEMA


def drop_folder(root: str, run_date: dt.date | str) -> str:
    day = run_date.isoformat() if isinstance(run_date, dt.date) else str(run_date)
    return f"{root.rstrip('/')}/date={day}"


def _missing_path(exc: AnalysisException) -> bool:
    condition = getattr(exc, "getCondition", None)
    name = condition() if callable(condition) else None
    if name is None:
        name = exc.getErrorClass() if hasattr(exc, "getErrorClass") else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc)


def scan_run_date(spark: SparkSession, root: str, run_date: dt.date | str) -> DataFrame | None:
    """Read the drop folder of one run date only, or ``None`` when it is absent.

    Only that folder is listed and read. A missing folder means there is
    nothing to load; any other read failure propagates.
    """
    try:
        df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(drop_folder(root, run_date))
        # Listing happens here; the data itself is read lazily.
        df.inputFiles()
        return df
    except AnalysisException as exc:
        if _missing_path(exc):
            return None
        raise


def scan_drops(spark: SparkSession, root: str, days: list[dt.date | str] | None = None) -> DataFrame:
    """All drops, or only the listed days, with ``drop_date`` from the folder.

    Day filters prune folders before any file is opened.
    """
    schema = StructType([*SNAPSHOT_SCHEMA.fields, StructField("date", DateType())])
    df = spark.read.schema(schema).parquet(root)
    df = df.withColumnRenamed("date", "drop_date")
    if days is not None:
        wanted = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days]
        df = df.filter(F.col("drop_date").isin(wanted))
    return df
