"""Audits: what building brokers and room controllers sent, held against what should have followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions import json as J
from thermograph.functions.time import utc_day
from thermograph.operators import asof, messages
from thermograph.operators.decode import MEASURE_FIELDS
from thermograph.operators.windows import BUILDING_KEYS, ROOM_KEYS

LEVELS = ("heating", "cooling", "ventilation")


def _values_key(temperature: Column, humidity: Column) -> Column:
    """Both metrics as one text, in which null equals null and -0.0 equals 0.0."""
    text = lambda metric: F.coalesce((metric + F.lit(0.0).cast("float")).cast("string"), F.lit("null"))
    return F.concat_ws("/", text(temperature), text(humidity))


def bridged_messages(building_log: DataFrame, readings: DataFrame, before_seconds: int = 1,
                     within_seconds: int = 86400) -> DataFrame:
    """Every local measure message with its ``outcome``: ``unreadable``, ``landed`` or ``lost``.

    A message has landed when a reading of the same sensor and values reached the
    backend from ``before_seconds`` before to ``within_seconds`` after it. One reading
    may serve several messages. ``delay_seconds`` is that of the earliest such reading.
    """
    local = messages.with_kind(building_log).where(F.col("kind") == "measure")
    parsed = J.with_parsed_object(local, "payload", MEASURE_FIELDS, "_m")
    sent = parsed.select("seq", *ROOM_KEYS, "sensor", "payload", "ingest_ts", F.col("_m").isNotNull().alias("_readable"),
                         _values_key(J.finite_float(F.col("_m.temperature")), J.finite_float(F.col("_m.humidity"))).alias("_values"))
    keys = [*ROOM_KEYS, "sensor", "_values"]
    arrived = readings.select(*ROOM_KEYS, "sensor", _values_key(F.col("temperature"), F.col("humidity")).alias("_values"),
                              F.col("ingest_ts").alias("ctx_ts"), "seq", F.struct("ingest_ts").alias("ctx"))
    earliest = F.col("ingest_ts") - F.expr(f"INTERVAL {before_seconds} SECONDS")
    found = asof.next_context(sent, earliest, arrived, keys, "_reading")
    delay = (F.unix_micros("_reading.ingest_ts") - F.unix_micros("ingest_ts")) / 1e6
    landed = F.col("_readable") & F.coalesce(delay <= within_seconds, F.lit(False))
    return found.select("seq", *ROOM_KEYS, "sensor", "payload", "ingest_ts",
                        F.when(~F.col("_readable"), "unreadable").when(landed, "landed").otherwise("lost").alias("outcome"),
                        F.when(landed, delay).alias("delay_seconds"))


def bridge_report(checked: DataFrame) -> DataFrame:
    """Messages sent, unreadable, landed and lost per building and UTC day, from ``bridged_messages``."""
    count = lambda outcome: F.count_if(F.col("outcome") == outcome).alias(outcome)
    return checked.groupBy(*BUILDING_KEYS, utc_day(F.col("ingest_ts")).alias("day")).agg(
        F.count("*").alias("sent"), *map(count, ("unreadable", "landed", "lost")),
        F.avg("delay_seconds").alias("mean_delay_seconds"))


def controller_report(due: DataFrame, published: DataFrame, slice_seconds: int = 5) -> DataFrame:
    """Per room and UTC day, slices whose published setting agrees with the one due, differs, or is missing.

    ``due`` holds a setting for each slice, ``published`` the valid settings that
    controllers sent. A slice is answered by the earliest setting sent from its end
    on, before the next slice's end.
    """
    answers = published.select(*ROOM_KEYS, F.col("ingest_ts").alias("ctx_ts"), "seq", F.struct("ingest_ts", *LEVELS).alias("ctx"))
    end = F.col("slice_start") + F.expr(f"INTERVAL {slice_seconds} SECONDS")
    found = asof.next_context(due, end, answers, ROOM_KEYS, "_answer")
    in_time = F.coalesce(F.col("_answer.ingest_ts") < end + F.expr(f"INTERVAL {slice_seconds} SECONDS"), F.lit(False))
    same = F.struct(*LEVELS) == F.struct(*(F.col(f"_answer.{c}").alias(c) for c in LEVELS))
    return found.groupBy(*ROOM_KEYS, utc_day(F.col("slice_start")).alias("day")).agg(
        F.count("*").alias("slices"), F.count_if(in_time & same).alias("agreeing"),
        F.count_if(in_time & ~same).alias("differing"), F.count_if(~in_time).alias("missing"))
