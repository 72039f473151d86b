"""Second chance for quarantined rows: repair what is only written differently,
check again, and release what passes."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.rules import customer_violations, reasons_array
from quayside.schemas import CHANGE_COLUMNS
from quayside.sinks.named_tables import replace_table


def repaired_country(country: Column) -> Column:
    """The code without surrounding spaces and in capital letters."""
    return F.translate(F.trim(country), string.ascii_lowercase, string.ascii_uppercase)


def repaired_dob(dob: Column) -> Column:
    """A real date written ``MM/dd/yyyy`` as ``yyyy-MM-dd``; other text stays."""
    day = F.when(dob.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(dob, "MM/dd/yyyy"))
    return F.coalesce(F.date_format(day, "yyyy-MM-dd"), dob)


def held_back(enriched: DataFrame) -> DataFrame:
    """The flagged rows of the enriched layer as a quarantine to replay."""
    return enriched.where("is_quarantined").select(*CHANGE_COLUMNS, "dq_reasons", F.lit(False).alias("is_released"))


def recheck(quarantined: DataFrame, as_of: dt.date) -> DataFrame:
    """Quarantined rows after repair, with the reasons left in ``dq_reasons``
    and ``is_released`` where none is. Rows released before stay released."""
    rows = quarantined.withColumns({"country": repaired_country(F.col("country")), "dob": repaired_dob(F.col("dob"))})
    left = F.when(~F.col("is_released"), reasons_array(customer_violations(as_of))).otherwise(F.col("dq_reasons"))
    return rows.select(*CHANGE_COLUMNS, left.alias("dq_reasons")).withColumn("is_released", F.size("dq_reasons") == 0)


def replay_quarantine(spark: SparkSession, quarantine: str, valid: str, all_valid: str, as_of: dt.date) -> DataFrame:
    """Repair and recheck the rows of the named table ``quarantine``.

    The view ``all_valid`` shows the rows of the named table ``valid`` and the
    released ones. Both sides of a release change in one step, as a row is
    marked in the quarantine and not copied: a run that fails or is repeated
    neither loses a row nor releases it twice. Returns the quarantine.
    """
    replace_table(recheck(spark.table(quarantine), as_of), quarantine)
    columns = ", ".join(CHANGE_COLUMNS)
    spark.sql(f"""create or replace view {all_valid} as
        select {columns} from {valid} union all select {columns} from {quarantine} where is_released""")
    return spark.table(quarantine)
