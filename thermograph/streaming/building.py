"""Streams over the building and connection logs: latest weather and sensor state.

Both logs are read as file streams and merged into one event envelope. Each
micro-batch appends its events to an event table and then recomputes the
sensor histories of the buildings it touched, from all of their events. A
building's history depends only on its own commands and disconnects, and those
are few next to the readings, so the recomputation is small, and it makes the
result independent of the order in which the two logs' files arrive. Histories
are stored partitioned by building, each micro-batch replacing only the
buildings it touched.

Command rows can be declared late: a row whose ``ingest_ts`` is more than the
delay older than the greatest ``ingest_ts`` among rows with smaller ``seq``.
Late commands go to a side table and are not applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators import messages, sensors
from thermograph.operators.sequences import running_max, seq_chunk
from thermograph.sinks.tables import VersionedTable, overwrite_partitions, read_or_none
from thermograph.sources.tables import BUILDING_LOG_SCHEMA, CONNECTION_LOG_SCHEMA, stream_path

BUILDING = ["area", "building"]


def log_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None) -> DataFrame:
    schema = {"building_log": BUILDING_LOG_SCHEMA, "connection_log": CONNECTION_LOG_SCHEMA}[name]
    return spark.readStream.schema(schema).parquet(stream_path(folder, pattern) if pattern else folder)


def event_envelope(building: DataFrame, connections: DataFrame) -> DataFrame:
    """Both logs as one stream: ``src`` is ``building`` or ``connection``; ``ts`` the log's time."""
    b = building.select(F.lit("building").alias("src"), "seq", "area", "building", "topic", "payload",
                        "client_id", F.col("ingest_ts").alias("ts"),
                        F.lit(None).cast("string").alias("sensor"), F.lit(None).cast("string").alias("event"),
                        F.lit(None).cast("int").alias("reason"))
    c = connections.select(F.lit("connection").alias("src"), "seq", "area", "building",
                           F.lit(None).cast("string").alias("topic"), F.lit(None).cast("string").alias("payload"),
                           "client_id", F.col("event_ts").alias("ts"), "sensor", "event", "reason")
    return b.unionByName(c)


class WeatherSink:
    """Keeps each building's latest valid weather; an older message never replaces a newer one."""

    def __init__(self, root: str):
        self.table = VersionedTable(f"{root.rstrip('/')}/current_weather")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = batch.where(F.col("src") == "building").select(
            "seq", "area", "building", "topic", "payload", "client_id", F.col("ts").alias("ingest_ts"))
        fresh = messages.valid_weather(log)
        current = self.table.read(spark)
        if current is not None:
            fresh = fresh.unionByName(current.select(
                "seq", "area", "building", F.col("as_of").alias("ingest_ts"), "humidity", "tempc"))
        self.table.write_next(spark, messages.latest_by(fresh, BUILDING, ["humidity", "tempc"]))

    def current(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select("area", "building", "humidity", "tempc", "as_of", "seq")


class SensorStateSink:
    """Maintains sensor histories per building from command and disconnect events."""

    def __init__(self, root: str, late_delay_seconds: int | None = None):
        self.root = root.rstrip("/")
        self.late_delay = late_delay_seconds

    def _latest_ingest_before(self, spark: SparkSession, batch_id: int):
        meta = read_or_none(spark, f"{self.root}/meta")
        if meta is None:
            return None
        return meta.where(F.col("batch_id") < batch_id).agg(F.max("max_ingest_us")).first()[0]

    def _mark_late(self, spark: SparkSession, log: DataFrame, batch_id: int) -> DataFrame:
        """Add ``late``: ingest time more than the delay behind all rows with smaller seq."""
        before = self._latest_ingest_before(spark, batch_id)
        marked = running_max(log.withColumn("_chunk", seq_chunk(F.col("seq"))), [], ["seq"],
                             "ingest_ts", "_chunk", inclusive=False, name="_prior_max")
        prior = F.col("_prior_max")
        if before is not None:
            prior = F.greatest(prior, F.timestamp_micros(F.lit(before)))
        late = prior - F.expr(f"INTERVAL {self.late_delay} SECONDS") > F.col("ingest_ts")
        latest = log.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
        top = max([v for v in (before, latest) if v is not None], default=None)
        meta = spark.createDataFrame([(top, batch_id)], "max_ingest_us long, batch_id long")
        overwrite_partitions(meta, f"{self.root}/meta", ["batch_id"])
        return marked.withColumn("late", F.coalesce(late, F.lit(False))).drop("_chunk", "_prior_max")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        log = batch.where(F.col("src") == "building").select(
            "seq", "area", "building", "topic", "payload", "client_id", F.col("ts").alias("ingest_ts"))
        if self.late_delay is not None:
            log = self._mark_late(spark, log, batch_id).persist()
            late_cmds = messages.commands(log.where("late"))
            overwrite_partitions(late_cmds.withColumn("batch_id", F.lit(batch_id)),
                                 f"{self.root}/late_commands", ["batch_id"])
            log = log.where(~F.col("late")).drop("late")
        cmds = messages.commands(log).select(
            F.lit(sensors.KIND_COMMAND).alias("kind"), "seq", "area", "building", "command", "room",
            "sensor", F.col("cmd_ts").alias("t"))
        conns = batch.where(F.col("src") == "connection").select(
            "seq", "area", "building", "client_id", "sensor", "event", "reason", F.col("ts").alias("event_ts"))
        dis = sensors.disconnects(conns).select(
            F.lit(sensors.KIND_DISCONNECT).alias("kind"), "seq", "area", "building",
            F.lit("disconnect").alias("command"), F.lit(None).cast("string").alias("room"), "sensor",
            F.col("event_ts").alias("t"))
        events = cmds.unionByName(dis).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(events, f"{self.root}/events", ["batch_id"])
        touched = events.select(*BUILDING).distinct()
        every = spark.read.parquet(f"{self.root}/events")
        mine = every.join(touched, on=BUILDING, how="left_semi")
        commands = mine.where(F.col("kind") == sensors.KIND_COMMAND).select(
            "seq", "area", "building", "command", "room", "sensor", F.col("t").alias("cmd_ts"))
        disconnect_events = mine.where(F.col("kind") == sensors.KIND_DISCONNECT).select(
            "seq", "area", "building", "sensor", F.col("t").alias("event_ts"))
        hist = sensors.history(sensors.sensor_events(sensors.fan_out(commands), disconnect_events))
        placeholder = touched.select(*BUILDING, F.lit(None).cast("string").alias("sensor"),
                                     F.lit(None).cast("string").alias("room"),
                                     F.lit(None).cast("boolean").alias("is_on"),
                                     F.lit(None).cast("timestamp").alias("valid_from"),
                                     F.lit(None).cast("timestamp").alias("valid_to"))
        overwrite_partitions(hist.unionByName(placeholder), f"{self.root}/history", BUILDING)
        if self.late_delay is not None:
            log.unpersist()
        batch.unpersist()

    def history(self, spark: SparkSession) -> DataFrame:
        schema = ("sensor string, room string, is_on boolean, valid_from timestamp, valid_to timestamp, "
                  "area string, building string")
        h = spark.read.schema(schema).parquet(f"{self.root}/history").where(F.col("sensor").isNotNull())
        return h.select(*sensors.HISTORY_COLUMNS)

    def late_commands(self, spark: SparkSession) -> DataFrame | None:
        t = read_or_none(spark, f"{self.root}/late_commands")
        return None if t is None else t.drop("batch_id")


def active_counts(history: DataFrame) -> DataFrame:
    """Per building: sensors with any history, and those whose last interval is on."""
    last = history.where(F.col("valid_to").isNull())
    return (last.groupBy(*BUILDING)
            .agg(F.count(F.lit(1)).alias("sensors"),
                 F.count(F.when(F.col("is_on"), 1)).alias("sensors_on")))


def run_sink(spark: SparkSession, data_dir: str, root: str, sink, name: str,
             with_connections: bool = True) -> None:
    """Stream the landed logs of ``data_dir`` through ``sink`` until all are processed."""
    b = log_stream(spark, data_dir, "building_log", "building_log.parquet")
    c = log_stream(spark, data_dir, "connection_log", "connection_log.parquet")
    if not with_connections:
        c = c.where(F.lit(False))
    query = (event_envelope(b, c).writeStream.queryName(name).foreachBatch(sink.process)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
