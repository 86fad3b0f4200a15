"""Partitioned, rerunnable table writes on plain Parquet.

* ``overwrite_partitions`` replaces exactly the partitions present in the data
  (dynamic partition overwrite) and leaves all others untouched, so a job can
  be rerun for some days without disturbing the rest.
* ``merge_on_key`` lands a batch into a partitioned table keyed by a unique
  column: only the partitions the batch touches are read, unioned with the
  batch, deduplicated on the key and rewritten. The merged partitions are
  checkpointed to the shared checkpoint folder first, because Spark cannot
  overwrite a path it is still reading from.
* ``publish_batch`` writes a stream's micro-batch under a temporary name and renames it.
* ``VersionedTable`` keeps small state tables (one row per sensor) as numbered
  versions; a merge writes version n + 1 from version n, and readers use the
  newest complete version.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from thermograph import session


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def replace_days(df: DataFrame, path: str, column: str, first: date, last: date) -> DataFrame:
    """Write ``df``, partitioned by date ``column``, in place of all rows from ``first`` to ``last``.

    A day without new rows is overwritten by an empty partition. ``df`` is computed
    once. Returns what the table now holds for these days.
    """
    spark = df.sparkSession
    session.checkpoint_root(spark)
    df = df.checkpoint()
    table = lambda: spark.read.schema(df.schema).parquet(path).where(F.col(column).between(first, last))
    days = lambda rows: {r[0] for r in rows.select(column).distinct().collect()}
    before = days(table()) if read_or_none(spark, path) is not None else set()
    overwrite_partitions(df, path, [column])
    for day in sorted(before - days(df)) if before else ():
        df.limit(0).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={day.isoformat()}")
    return table()


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_on_key(spark: SparkSession, batch: DataFrame, path: str, key: str, partition_col: str) -> None:
    """Add the batch's rows whose ``key`` is not in the table yet; replays add nothing.

    Rows sharing a key are copies and must fall in the same partition.
    """
    session.checkpoint_root(spark)
    batch = batch.dropDuplicates([key])
    existing = read_or_none(spark, path)
    if existing is None:
        overwrite_partitions(batch, path, [partition_col])
        return
    # The batch's partition values (a few days) select the partitions to rewrite;
    # a literal list lets the scan prune every other partition.
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    current = existing.where(F.col(partition_col).isin(touched))
    merged = current.unionByName(batch.select(*existing.columns)).dropDuplicates([key])
    overwrite_partitions(merged.checkpoint(eager=True), path, [partition_col])


def _folder(spark: SparkSession, path: str):
    """A path with its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def publish_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to ``path/batch_id=N``, which appears at once when it is complete.

    A batch that is already there stays as it is, so a replay shows readers nothing new.
    """
    spark = df.sparkSession
    files, target = _folder(spark, f"{path}/batch_id={batch_id}")
    if files.exists(target):
        return
    hidden = f"{path}/_batch_id={batch_id}"  # readers pass over names with an underscore
    df.write.mode("overwrite").parquet(hidden)
    if not files.rename(_folder(spark, hidden)[1], target):
        raise OSError(f"cannot publish {target}")


def published(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame | None:
    """A micro-batch written by ``publish_batch``, or None."""
    files, target = _folder(spark, f"{path}/batch_id={batch_id}")
    return spark.read.schema(schema).parquet(str(target)) if files.exists(target) else None


class VersionedTable:
    """A small table stored as numbered versions under ``path/v=<n>``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def latest_version(self, spark: SparkSession) -> int | None:
        """The newest version that was written completely."""
        files, path = _folder(spark, self.path)
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        versions = sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True)
        return next((v for v in versions if files.exists(_folder(spark, f"{self.path}/v={v}/_SUCCESS")[1])), None)

    def read(self, spark: SparkSession) -> DataFrame | None:
        version = self.latest_version(spark)
        if version is None:
            return None
        return spark.read.parquet(f"{self.path}/v={version}")

    def write_next(self, spark: SparkSession, df: DataFrame) -> None:
        version = self.latest_version(spark)
        nxt = 0 if version is None else version + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={nxt}")
