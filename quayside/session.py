"""Session settings and the shared work folder.

The settings follow the sizing rules of the jobs: 128 MB input splits, adaptive
execution with partition coalescing and skew-join splitting, and UTC as the
session zone because reports bucket times by UTC day.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

MB = 1024 * 1024

# Settings every job in this package relies on.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(1 * MB),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MB),
    "spark.sql.files.maxPartitionBytes": str(128 * MB),
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(
    app_name: str = "quayside",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package settings.

    ``shuffle_partitions`` should be about input bytes / 128 MB on a cluster
    (adaptive execution then coalesces small partitions); locally a small
    number matching the cores is right.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Days and zone-less times are read in UTC throughout the package."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable package settings to an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and all
    intermediate tables of the package go below it. Only when the session has
    no such setting in a local run is a fresh local folder created and set;
    a cluster without it is refused, as its executors could not share one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors reach")
    if not root:
        root = tempfile.mkdtemp(prefix="quayside-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the checkpoint root for one run's table."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "checkpoint"):
    """Cut the lineage of an intermediate result reused by several actions.

    The result is written once to the shared checkpoint folder, so later
    actions neither recompute it nor depend on executors that may be lost.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)
