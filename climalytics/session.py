"""Spark session helpers shared by the jobs, the command line and the tests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ROW_GROUP_BYTES = 1 << 24
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Settings every job relies on: UTC for all timestamps (observation instants
# are UTC), adaptive execution for runtime re-planning of shuffles and skew,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "climalytics",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and cut lineage.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Jobs
    that materialise intermediate tables or keep streaming progress write below
    it, so an executor loss never loses state held on one machine.  A local session
    that names none uses a folder below its SQL warehouse; on a cluster that folder
    may lie on one machine, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_climalytics_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The written copy cuts the lineage: losing an executor later costs a re-read,
    not a recomputation, and each expensive step runs once.  Row groups are small, as
    every writing task holds one in memory.  The shuffle files of the step are removed as soon
    as it is written, so long jobs do not fill the disks.  ``batch_bytes`` limits the rows that
    the step's Arrow functions get at a time; both the executor and its Python worker hold them.
    """
    spark, schema = df.sparkSession, df.schema
    path = scratch_path(spark, name)
    settings = {REMOVE_SHUFFLES: "true"} | ({ARROW_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(schema).parquet(path)
