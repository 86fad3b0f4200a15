"""Session settings the jobs rely on.

All times are interpreted in UTC (days, hours and Monday-based weeks are UTC
calendar units), so every job pins the session time zone. Adaptive query
execution stays on: it coalesces small shuffle partitions, splits skewed join
partitions (one room may hold a large share of all readings) and turns a
shuffle join into a broadcast join only after measuring the real size of the
smaller side.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Long texts go to Python workers in small batches, so a worker's memory stays low.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streams keep their state on disk, so it may outgrow an executor's memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch saves what it changed, not its whole state, and looks nothing up only to count rows.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs (UTC clock, adaptive execution)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "thermograph",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    ``master`` is the cluster master URL; on a cluster it is passed on the
    command line. The web UI is left off.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor can
    reach. Only when the setting is absent (a local run or a test) is a fresh
    folder chosen and recorded in the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"thermograph-{uuid.uuid4().hex[:12]}")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
