"""Decoding measure messages into readings, and encoding readings back.

A measure message is a reading when its key is a qualified measure topic and
its value is one JSON object. Everything else is quarantined with a reason, so
readings and rejects together account for every distinct broker record.

Landed batches are sometimes written twice: rows with the same ``seq`` are
copies of one broker record. Deduplication happens after decoding, on the
narrow decoded rows, so the shuffle that removes copies never carries the
payload text (which can be several kilobytes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions import json as J
from thermograph.functions import topics

MEASURE_FIELDS = "temperature float, humidity float, timestamp long"

READING_COLUMNS = ["seq", "area", "building", "room", "sensor", "temperature", "humidity",
                   "event_ts", "ingest_ts"]
REJECT_COLUMNS = ["seq", "key", "value", "ingest_ts", "reason"]


def classify_records(messages: DataFrame, zero_default: bool = False) -> DataFrame:
    """Decode every record of a measure feed without dropping any.

    Input columns: ``seq, key, value, ingest_ts``. Adds the location, the typed
    metrics, ``event_ts``, ``device_time`` (the time came from the payload) and
    ``reason``, null for a reading and ``bad_key`` or ``bad_payload`` for a reject.

    A metric is kept when it is a finite JSON number; text such as ``"21.5"``,
    ``null``, ``NaN`` or an absent field gives null, or 0.0 with
    ``zero_default``. ``event_ts`` is the payload ``timestamp`` when it is a JSON
    integer (epoch seconds), else the broker's ``ingest_ts``.
    """
    reason = (F.when(~F.col("_loc.valid"), F.lit("bad_key"))
              .when(F.col("_m").isNull(), F.lit("bad_payload")))
    temperature = J.finite_float(F.col("_m.temperature"))
    humidity = J.finite_float(F.col("_m.humidity"))
    if zero_default:
        temperature = F.coalesce(temperature, F.lit(0.0).cast("float"))
        humidity = F.coalesce(humidity, F.lit(0.0).cast("float"))
    stamp = F.col("_m.timestamp")
    device_time = F.coalesce(J.epoch_seconds_in_range(stamp), F.lit(False))
    parsed = J.with_parsed_object(messages.select("seq", "key", "value", "ingest_ts"), "value",
                                  MEASURE_FIELDS, "_m")
    return (J.with_value(parsed, "_levels", topics.levels(F.col("key")))
            .withColumn("_loc", topics.measure_location(F.col("_levels")))
            .select(
                "seq", "key", "value", "ingest_ts",
                reason.alias("reason"),
                F.col("_loc.area").alias("area"),
                F.col("_loc.building").alias("building"),
                F.col("_loc.room").alias("room"),
                F.col("_loc.sensor").alias("sensor"),
                temperature.cast("float").alias("temperature"),
                humidity.cast("float").alias("humidity"),
                F.when(device_time, F.timestamp_seconds(stamp))
                 .otherwise(F.col("ingest_ts")).alias("event_ts"),
                device_time.alias("device_time"),
            ))


def readings(messages: DataFrame, zero_default: bool = False,
             with_device_time: bool = False) -> DataFrame:
    """Typed readings of a measure feed, one per distinct ``seq``.

    Equal messages under different ``seq`` values stay separate readings (they
    cannot be told apart from repeated values). ``with_device_time`` keeps the
    boolean ``device_time`` column for jobs that need to know where the time
    came from.
    """
    cols = READING_COLUMNS + (["device_time"] if with_device_time else [])
    decoded = classify_records(messages, zero_default)
    return (decoded.where(F.col("reason").isNull())
            .select(*cols)
            .dropDuplicates(["seq"]))


def rejects(messages: DataFrame) -> DataFrame:
    """Records that cannot become readings, unchanged, with ``reason``; one per ``seq``."""
    return (classify_records(messages)
            .where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS)
            .dropDuplicates(["seq"]))


def topic_locations(messages: DataFrame) -> DataFrame:
    """Every distinct non-null key with the location it names, or marked invalid.

    ``messages`` counts the distinct broker records with that key. The count is
    computed in two aggregations (distinct ``(key, seq)`` pairs, then a count per
    key) so that a key holding a large share of all records is combined
    map-side instead of building one huge distinct set.
    """
    loc = topics.qualified_measure_location(F.col("key"))
    per_key = (messages.where(F.col("key").isNotNull())
               .select("key", "seq").distinct()
               .groupBy("key").agg(F.count(F.lit(1)).alias("messages")))
    return per_key.select(
        "key",
        loc["valid"].alias("valid"), loc["area"].alias("area"),
        loc["building"].alias("building"), loc["room"].alias("room"),
        loc["sensor"].alias("sensor"), "messages")


def encode(readings_df: DataFrame) -> DataFrame:
    """Turn readings back into measure messages: qualified topic and JSON payload.

    Readings without any metric are not encoded. A null metric is left out of
    the payload; ``timestamp`` is the whole epoch second of ``event_ts``. Float
    values are written in their shortest round-trip form, so decoding the
    payload gives back the same 32-bit floats.
    """
    payload = F.to_json(F.struct(
        F.col("humidity").alias("humidity"),
        F.col("temperature").alias("temperature"),
        F.floor(F.unix_micros("event_ts") / F.lit(1_000_000)).cast("long").alias("timestamp"),
    ))
    key = F.concat(F.lit("area/"), F.col("area"), F.lit("/building/"), F.col("building"),
                   F.lit("/room/"), F.col("room"), F.lit("/sensor/"), F.col("sensor"),
                   F.lit("/measure"))
    return (readings_df
            .where(F.col("temperature").isNotNull() | F.col("humidity").isNotNull())
            .select("seq", key.alias("key"), payload.alias("value")))
