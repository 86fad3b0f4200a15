"""Readers for the three landed broker logs.

Each log is read with a fixed schema, never inferred, so a malformed file fails
loudly instead of silently changing column types. Only the columns a job uses
reach the Parquet scan: Catalyst prunes the rest and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Broker record of a bridged measure message: the MQTT topic is the key, the
# payload text the value.
MEASURE_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# Capture of one building broker's local traffic.
BUILDING_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# Broker connection events of clients.
CONNECTION_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("reason", T.IntegerType()),
    T.StructField("event_ts", T.TimestampType()),
])

SMALL_SCAN = 8

SCHEMAS = {
    "measure_log": MEASURE_LOG_SCHEMA,
    "building_log": BUILDING_LOG_SCHEMA,
    "connection_log": CONNECTION_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, pattern: str) -> str:
    """Where a file stream finds the tables in ``folder`` whose names match ``pattern``.

    A table is a single file or a folder of files. The braces make the path a
    pattern in any case, which a stream needs to read a single file.
    """
    return f"{folder.rstrip('/')}/{{{pattern}}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed log as a batch DataFrame with its fixed schema.

    A small table stored in a few large row groups scans as only a few
    partitions, however small its splits, which would leave most cores idle during
    the CPU-heavy payload parsing. Only a scan of under ``SMALL_SCAN`` partitions is
    spread over the cores, so a large input is never shuffled for that.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SCAN):
        df = df.repartition(cores)
    return df


def measure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measure_log")


def building_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "building_log")


def connection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connection_log")
