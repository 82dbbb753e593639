"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. ANSI mode stays as Spark ships it; the
# expressions use try_cast / try_divide where bad input must become NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (one digest per distinct review in de-duplication) lives
    # in RocksDB on local disk instead of the JVM heap; changelog checkpoints
    # upload only what changed in each micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "revlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the context's checkpoint folder, which ``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir`` sets. Jobs that write intermediate
    tables put them below it, so every executor and a restarted driver see
    the same files. When no folder is set, one is made below the warehouse
    directory (``spark.sql.warehouse.dir``), which clusters keep on shared
    storage.
    """
    ctx_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if ctx_dir.isDefined():
        return ctx_dir.get().rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_checkpoints")
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is set."""
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path below the shared checkpoint folder for one run's output."""
    return "/".join([checkpoint_root(spark), "revlens", *parts, uuid.uuid4().hex])


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the files.

    Used where a small intermediate result (one row per product, say) feeds
    several branches of a plan: each branch reads the checkpoint instead of
    recomputing the result from the review table, and a lost executor does
    not send the work back to the scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once below the shared work folder and go on from its Parquet files.

    Unlike a checkpoint, readers take only the columns they need.
    """
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
