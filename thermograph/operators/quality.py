"""Data-quality views of the measure feed: stuck sensors, redeliveries, clock skew, lateness.

Ordered rules along a sensor's or a topic's history (previous reading, run
start, latest earlier copy) are carried forward in time chunks (``sequences``)
rather than sorted per key in one task, since a stuck sensor or a repeated
message can account for a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.time import seconds_between, utc_day
from thermograph.operators.sequences import fill_forward, running_max, time_chunk

SENSOR = ["area", "building", "sensor"]
CHUNK_SECONDS = 3600


def stuck_runs(readings: DataFrame, min_readings: int = 12,
               chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Maximal runs of consecutive readings of a sensor with identical non-null metrics.

    The previous reading of each reading is carried forward as a struct; a
    reading starts a run unless it repeats its predecessor's values. Each
    reading then carries its run's start, and runs are counted by aggregation.
    """
    r = readings.select(*SENSOR, "seq", "event_ts", "temperature", "humidity",
                        time_chunk(F.col("event_ts"), chunk_seconds).alias("_chunk"))
    r = r.withColumn("_me", F.struct("temperature", "humidity"))
    r = fill_forward(r, SENSOR, ["event_ts", "seq"], ["_me"], "_chunk", inclusive=False, suffix="_prev")
    complete = F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
    repeats = (complete & F.col("_me_prev").isNotNull()
               & (F.col("_me_prev.temperature") == F.col("temperature"))
               & (F.col("_me_prev.humidity") == F.col("humidity")))
    r = r.withColumn("_start", F.when(complete & ~F.coalesce(repeats, F.lit(False)),
                                      F.struct("event_ts", "seq")))
    r = r.where(complete)
    r = fill_forward(r, SENSOR, ["event_ts", "seq"], ["_start"], "_chunk", suffix="_run")
    runs = (r.groupBy(*SENSOR, F.col("_start_run").alias("_run"))
            .agg(F.count(F.lit(1)).alias("readings"), F.max("event_ts").alias("run_end"),
                 F.first("temperature").alias("temperature"), F.first("humidity").alias("humidity")))
    return (runs.where(F.col("readings") >= min_readings)
            .select(*SENSOR, F.col("_run.event_ts").alias("run_start"), "run_end", "readings",
                    "temperature", "humidity"))


def redeliveries(messages: DataFrame, within_seconds: float = 10.0,
                 chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Messages repeating the previous message of the same topic and byte-identical payload.

    Rows sharing a ``seq`` count once. A row is a candidate when the latest
    earlier row with the same key and value (by ``ingest_ts``, then ``seq``) is
    at most ``within_seconds`` older.
    """
    m = (messages.where(F.col("key").isNotNull())
         .select("seq", "key", "value", "ingest_ts").dropDuplicates(["seq"])
         .withColumn("_chunk", time_chunk(F.col("ingest_ts"), chunk_seconds))
         .withColumn("_me", F.struct("ingest_ts", "seq")))
    m = fill_forward(m, ["key", "value"], ["ingest_ts", "seq"], ["_me"], "_chunk",
                     inclusive=False, suffix="_prev")
    delay = seconds_between(F.col("ingest_ts"), F.col("_me_prev.ingest_ts"))
    return (m.where(F.col("_me_prev").isNotNull())
            .select("seq", F.col("_me_prev.seq").alias("original_seq"), delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") <= within_seconds))


def clock_outliers(readings: DataFrame, limit_seconds: float = 3600.0) -> DataFrame:
    """Readings with a device time further than ``limit_seconds`` from their arrival time."""
    skew = seconds_between(F.col("event_ts"), F.col("ingest_ts"))
    return (readings.where("device_time")
            .select("seq", "area", "building", "room", "sensor", "event_ts", "ingest_ts",
                    skew.alias("skew_seconds"))
            .where(F.abs(F.col("skew_seconds")) > limit_seconds))


def arrival_watermarks(readings: DataFrame, delay_seconds: int = 3600,
                       max_ahead_seconds: int = 3600, chunk_seconds: int = 10,
                       seen_before=None) -> DataFrame:
    """Each counted reading with the event-time watermark in force when it arrived.

    Arrivals are ordered by ``ingest_ts``; rows with equal ``ingest_ts`` arrive
    together. Readings stamped more than ``max_ahead_seconds`` after their
    arrival are left out. The watermark at an arrival is the greatest event time
    of earlier arrivals minus ``delay_seconds`` (null before the first).
    ``seen_before`` is the greatest event time of arrivals already processed
    (a previous micro-batch), if any. The running maximum is taken over one row
    per arrival instant, chunked by arrival time, so no single task sees the
    whole feed.
    """
    ahead = seconds_between(F.col("event_ts"), F.col("ingest_ts"))
    kept = readings.where(ahead <= max_ahead_seconds)
    arrivals = (kept.groupBy("ingest_ts").agg(F.max("event_ts").alias("_latest"))
                .withColumn("_chunk", time_chunk(F.col("ingest_ts"), chunk_seconds)))
    marks = running_max(arrivals, [], ["ingest_ts"], "_latest", "_chunk", inclusive=False,
                        name="_seen")
    seen = F.col("_seen")
    if seen_before is not None:
        seen = F.greatest(seen, F.lit(seen_before).cast("timestamp"))
    marks = marks.select("ingest_ts", (seen - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
                         .alias("watermark"))
    return kept.join(marks, on="ingest_ts", how="left")


def late_rows(readings: DataFrame, delay_seconds: int = 3600, max_ahead_seconds: int = 3600) -> DataFrame:
    """Readings whose event time is behind the watermark at their arrival."""
    w = arrival_watermarks(readings, delay_seconds, max_ahead_seconds)
    return (w.where(F.col("event_ts") < F.col("watermark"))
            .select("seq", "area", "building", "room", "sensor", "event_ts", "ingest_ts", "watermark",
                    seconds_between(F.col("watermark"), F.col("event_ts")).alias("behind_seconds")))


def building_daily_summary(readings: DataFrame) -> DataFrame:
    """Per building and UTC day: readings, distinct sensors and rooms, min/max/mean of each metric."""
    t, h = F.col("temperature").cast("double"), F.col("humidity").cast("double")
    return (readings.groupBy("area", "building", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("sensor").alias("sensors"), F.countDistinct("room").alias("rooms"),
                 F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
                 F.avg(t).alias("mean_temperature"),
                 F.min(h).alias("min_humidity"), F.max(h).alias("max_humidity"),
                 F.avg(h).alias("mean_humidity")))
