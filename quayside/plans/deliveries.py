"""From a landing folder of CSV deliveries to the current state of customers,
in tables addressed by name."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.dedup import current_state
from quayside.plans.jobs import MAX_BROADCAST_FILES
from quayside.schemas import FEED_SCHEMA
from quayside.session import ensure_utc, materialize
from quayside.sinks.named_tables import LoadTable, upsert_table
from quayside.sinks.storage import list_data_files
from quayside.sources import feed

log = logging.getLogger(__name__)

MERGED = "merged_load"


@dataclass
class Delivered:
    """The current-state table and the names of the files this run rejected."""

    current: DataFrame
    rejected_files: DataFrame


def deliveries_to_current(spark: SparkSession, folder: str, raw_table: str, current_table: str) -> Delivered:
    """Load the new CSV files of a folder and bring the current state up to date.

    A file counts as a whole: one malformed record keeps all of it out, and it
    is tried again in the next run. The other files' rows are added to
    ``raw_table`` as one load. The table ``<raw_table>_files`` records which
    load brought which file, so no file is loaded twice, known by its name.
    ``current_table`` then takes the latest version of each key in the loads
    that it lacks. Missing tables are created. A run that fails at any point
    can simply be repeated.

    Fails before writing when the folder holds no file that was or can be
    loaded. A folder without new files leaves both tables as they are.
    """
    ensure_utc(spark)
    raw, ledger = LoadTable(spark, raw_table), LoadTable(spark, f"{raw_table}_files")
    landed = {f.path.rsplit("/", 1)[1]: f.path for f in list_data_files(spark, folder, ".csv")}
    loads = raw.loads()
    names = spark.createDataFrame([(n,) for n in landed], "file_name string")
    if loads:
        # a record without its load is left from a run that failed
        names = names.join(ledger.read().where(F.col("load") <= loads[-1]), "file_name", "left_anti")
    new = [r["file_name"] for r in names.collect()]  # at most the files just listed
    rejected = spark.createDataFrame([], "file_name string")
    if new:
        parsed = feed.parse_records(feed.landed_records(spark, [landed[n] for n in new]))
        verdicts = materialize(feed.file_verdicts(parsed), "verdicts")
        accepted = verdicts.where("accepted").select("file_name", "data_lines")
        rejected = verdicts.where("not accepted").select("file_name")
        if n_rejected := rejected.count():
            log.warning("%d files rejected: malformed records", n_rejected)
        if not accepted.isEmpty():
            load = loads[-1] + 1 if loads else 1
            ledger.add(accepted, load)
            if len(new) <= MAX_BROADCAST_FILES:
                accepted = F.broadcast(accepted)
            rows = parsed.join(accepted, "file_name", "left_semi")
            raw.add(rows.select(*FEED_SCHEMA.fieldNames(), "file_name"), load)
    if len(new) == len(landed) and len(raw.loads()) == len(loads):
        raise RuntimeError(f"No rows to write: no file in {folder} can be loaded")
    _update_current(raw, current_table)
    return Delivered(spark.table(current_table), rejected)


def _update_current(raw: LoadTable, current_table: str) -> None:
    """Merge the loads that the current state lacks. Merging one again changes
    nothing, so its number may be noted after the merge."""
    spark, last = raw.spark, raw.loads()[-1]
    merged = 0
    if spark.catalog.tableExists(current_table):
        properties = {r["key"]: r["value"] for r in spark.sql(f"show tblproperties {current_table}").collect()}
        merged = int(properties.get(MERGED, 0))
    if merged < last:
        latest = materialize(current_state(raw.read(after=merged).select(*FEED_SCHEMA.fieldNames())), "latest")
        upsert_table(latest, current_table, newer_only=True)
        spark.sql(f"alter table {current_table} set tblproperties ('{MERGED}' = '{last}')")
