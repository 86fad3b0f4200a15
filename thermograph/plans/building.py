"""Jobs over a building broker's local traffic (the building log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph import session
from thermograph.operators import messages
from thermograph.sinks.tables import stored
from thermograph.sources import tables


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.building_log(spark, data_dir)


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's kind (attach, on, off, weather, hvac, measure, unhandled), room and sensor."""
    return messages.classify(_log(spark, data_dir))


def topic_filter(spark: SparkSession, data_dir: str, subscription: str = "room/+/hvac") -> DataFrame:
    """Messages whose topic matches an MQTT subscription filter (default: every room's HVAC)."""
    return messages.topic_filter(_log(spark, data_dir), subscription)


def room_filter(spark: SparkSession, data_dir: str, room: str = "1") -> DataFrame:
    """One room's messages in every building, matched by topic prefix ignoring case."""
    return messages.room_filter(_log(spark, data_dir), room)


def parse_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dashboard commands: attach with room and sensor, building-wide on and off."""
    return messages.commands(_log(spark, data_dir))


def validate_weather(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Weather messages accepted or rejected as a whole, with the reason."""
    return messages.validate_weather(_log(spark, data_dir), strict)


def validate_hvac(spark: SparkSession, data_dir: str) -> DataFrame:
    """HVAC setting messages accepted only when all three levels are integers."""
    return messages.validate_hvac(_log(spark, data_dir))


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's latest valid outdoor weather."""
    return messages.current_weather(_log(spark, data_dir))


def latest_room_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's HVAC setting now in force."""
    return messages.latest_room_setting(_log(spark, data_dir))


def hvac_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moments each room's HVAC setting changed, with old and new levels."""
    return messages.setting_changes(_log(spark, data_dir))


def message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count and payload bytes per building, hour and kind."""
    return messages.message_volume(_log(spark, data_dir))


def bridge_building_measures(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    """Every building's local measure messages, qualified and merged into one feed.

    The feed is written to the table ``feed``, by default a fresh one below the checkpoint root.
    """
    return stored(messages.bridge_measures(_log(spark, data_dir)), feed or session.scratch_path(spark, "bridged-feed"))
