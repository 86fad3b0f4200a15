"""Building broker traffic: routing, classification and payload validation.

The building log holds every message of a building's local broker: HVAC
settings, weather, dashboard commands and local measure traffic. These
operators classify topics, select subscriptions, validate payloads and keep
the latest valid value per building or room. "Latest" is an aggregation with
``max_by`` over ``(ingest_ts, seq)``, which combines map-side and needs no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions import json as J
from thermograph.functions import topics
from thermograph.functions.time import utc_hour
from thermograph.operators.sequences import fill_forward, time_chunk

BUILDING_LOG_COLUMNS = ["seq", "area", "building", "topic", "payload", "client_id", "ingest_ts"]


def classify(log: DataFrame) -> DataFrame:
    """Each message with its ``kind`` and the room and sensor its topic names."""
    c = topics.classify_local_topic(F.col("topic"))
    return log.select("seq", "area", "building", c["kind"].alias("kind"),
                      c["room"].alias("room"), c["sensor"].alias("sensor"))


def with_kind(log: DataFrame) -> DataFrame:
    """The log with ``kind``, ``room`` and ``sensor`` columns added."""
    c = topics.classify_local_topic(F.col("topic"))
    return log.select("*", c["kind"].alias("kind"), c["room"].alias("room"),
                      c["sensor"].alias("sensor"))


def topic_filter(log: DataFrame, subscription: str) -> DataFrame:
    """Messages whose topic matches an MQTT subscription filter, unchanged."""
    return log.where(topics.matches_filter(F.col("topic"), subscription))


def room_filter(log: DataFrame, room: str) -> DataFrame:
    """One room's messages in every building: topic prefix ``room/{room}/``, ignoring case."""
    prefix = f"room/{room.lower()}/"
    return log.where(F.lower(F.col("topic")).startswith(prefix))


def commands(log: DataFrame) -> DataFrame:
    """Dashboard commands: attach (with room and sensor), on and off, timed by ``ingest_ts``."""
    k = with_kind(log)
    return (k.where(F.col("kind").isin("attach", "on", "off"))
            .select("seq", "area", "building", F.col("kind").alias("command"),
                    "room", "sensor", F.col("ingest_ts").alias("cmd_ts")))


def validate_weather(log: DataFrame, strict: bool = False) -> DataFrame:
    """Weather messages with ``accepted``, ``reason`` and the two values.

    Both ``humidity`` and ``tempc`` must be JSON numbers, else the whole message
    is rejected (``bad_json`` when the payload is not one JSON object,
    ``bad_field`` for an absent, null or non-numeric field). In strict mode each
    must also be written with a fraction or exponent (``not_float``).
    """
    k = J.with_parsed_object(with_kind(log).where(F.col("kind") == "weather"), "payload",
                             "humidity double, tempc double", "_w")
    fields_ok = F.col("_w.humidity").isNotNull() & F.col("_w.tempc").isNotNull()
    reason = (F.when(F.col("_w").isNull(), F.lit("bad_json"))
              .when(~fields_ok, F.lit("bad_field")))
    if strict:
        as_long = J.parse(F.col("payload"), "humidity long, tempc long")
        reason = reason.when(as_long["humidity"].isNotNull() | as_long["tempc"].isNotNull(),
                             F.lit("not_float"))
    checked = k.select("seq", "area", "building", "ingest_ts", reason.alias("reason"), "_w")
    accepted = F.col("reason").isNull()
    return checked.select(
        "seq", "area", "building", "ingest_ts", accepted.alias("accepted"), "reason",
        F.when(accepted, F.col("_w.humidity")).alias("humidity"),
        F.when(accepted, F.col("_w.tempc")).alias("tempc"))


def validate_hvac(log: DataFrame) -> DataFrame:
    """HVAC setting messages with ``accepted``, ``reason`` and the three levels.

    ``heating``, ``ventilation`` and ``cooling`` must all be JSON integers within
    32 bits (``1.0``, ``1.5`` and ``"2"`` are not); otherwise the whole message is
    rejected with ``bad_json`` or ``bad_field``.
    """
    k = J.with_parsed_object(with_kind(log).where(F.col("kind") == "hvac"), "payload",
                             "heating int, ventilation int, cooling int", "_l")
    fields_ok = (F.col("_l.heating").isNotNull() & F.col("_l.ventilation").isNotNull()
                 & F.col("_l.cooling").isNotNull())
    reason = F.when(F.col("_l").isNull(), F.lit("bad_json")).when(~fields_ok, F.lit("bad_field"))
    checked = k.select("seq", "area", "building", "room", "ingest_ts", reason.alias("reason"), "_l")
    accepted = F.col("reason").isNull()
    return checked.select(
        "seq", "area", "building", "room", "ingest_ts", accepted.alias("accepted"), "reason",
        *[F.when(accepted, F.col(f"_l.{c}")).alias(c) for c in ("heating", "ventilation", "cooling")])


def valid_weather(log: DataFrame) -> DataFrame:
    """Accepted weather (default mode): ``seq, area, building, ingest_ts, humidity, tempc``."""
    return (validate_weather(log).where("accepted")
            .select("seq", "area", "building", "ingest_ts", "humidity", "tempc"))


def valid_settings(log: DataFrame) -> DataFrame:
    """Accepted HVAC settings: ``seq, area, building, room, ingest_ts`` and the three levels."""
    return (validate_hvac(log).where("accepted")
            .select("seq", "area", "building", "room", "ingest_ts",
                    "heating", "ventilation", "cooling"))


def latest_by(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``ingest_ts``, ties to the greater ``seq``.

    Returns the keys, the values, ``as_of`` (its ``ingest_ts``) and ``seq``.
    """
    order = F.struct("ingest_ts", "seq")
    picked = F.max_by(F.struct(*values, F.col("ingest_ts").alias("as_of"), "seq"), order)
    return (df.groupBy(*keys).agg(picked.alias("_p"))
            .select(*keys, *[F.col(f"_p.{v}").alias(v) for v in values],
                    F.col("_p.as_of").alias("as_of"), F.col("_p.seq").alias("seq")))


def current_weather(log: DataFrame) -> DataFrame:
    """Each building's latest valid outdoor weather."""
    return latest_by(valid_weather(log), ["area", "building"], ["humidity", "tempc"])


def latest_room_setting(log: DataFrame) -> DataFrame:
    """Each room's HVAC setting in force: its latest valid setting message."""
    return latest_by(valid_settings(log), ["area", "building", "room"],
                     ["heating", "ventilation", "cooling"])


def setting_changes(log: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Moments a room's setting actually changed, with the previous levels.

    Settings of a room are ordered by ``ingest_ts`` then ``seq``; the setting
    before the first is 0, 0, 0. The previous setting is carried forward along
    the room's timeline in time chunks (``sequences``), so a busy room is never
    ordered in one task.
    """
    room = ["area", "building", "room"]
    levels = ("heating", "ventilation", "cooling")
    s = (valid_settings(log)
         .withColumn("_chunk", time_chunk(F.col("ingest_ts"), chunk_seconds))
         .withColumn("_lv", F.struct(*levels)))
    s = fill_forward(s, room, ["ingest_ts", "seq"], ["_lv"], "_chunk", inclusive=False, suffix="_prev")
    s = s.select("*", *[F.coalesce(F.col(f"_lv_prev.{c}"), F.lit(0)).alias(f"prev_{c}") for c in levels])
    changed = F.lit(False)
    for c in levels:
        changed = changed | (F.col(c) != F.col(f"prev_{c}"))
    return s.where(changed).select(
        "seq", *room, F.col("ingest_ts").alias("changed_at"), *levels,
        *[f"prev_{c}" for c in levels])


def message_volume(log: DataFrame) -> DataFrame:
    """Messages and payload bytes per building, UTC hour and message kind."""
    k = with_kind(log)
    return (k.groupBy("area", "building", utc_hour(F.col("ingest_ts")).alias("hour_start"), "kind")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("long").alias("payload_bytes")))


def bridge_measures(log: DataFrame) -> DataFrame:
    """Local measure messages qualified with area and building, in the measure-log envelope."""
    return (log.where(topics.is_local_measure(F.col("topic")))
            .select("seq", topics.qualify(F.col("area"), F.col("building"), F.col("topic")).alias("key"),
                    F.col("payload").alias("value"), "ingest_ts"))
