"""Sensor state jobs: fan-out, histories, ignored commands and readings checked against state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph import session
from thermograph.operators import messages, sensors
from thermograph.plans.readings import load_readings
from thermograph.sources import tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    fanned = sensors.fan_out(messages.commands(tables.building_log(spark, data_dir)))
    dis = sensors.disconnects(tables.connection_log(spark, data_dir))
    return sensors.sensor_events(fanned, dis)


def log_end(spark: SparkSession, data_dir: str) -> Column:
    """The greatest ``ingest_ts`` of the building log, where open intervals are cut off."""
    latest = tables.building_log(spark, data_dir).agg(F.max("ingest_ts")).first()[0]
    return F.lit(latest).cast("timestamp")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.history(_events(spark, data_dir))


def sensor_commands_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building-wide on and off sent to every sensor of the building; attach to its own sensor."""
    session.prepare(spark)
    return sensors.fan_out(messages.commands(tables.building_log(spark, data_dir)))


def sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's room and power state as validity intervals."""
    return history(spark, data_dir)


def ignored_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands a sensor ignores or that change nothing, with the reason."""
    return sensors.ignored(_events(spark, data_dir))


def sensor_room_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time a sensor was attached to a different room."""
    return sensors.room_moves(history(spark, data_dir))


def checked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.check_readings(load_readings(spark, data_dir), history(spark, data_dir))


def active_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings made while their sensor was on and attached to the room in the topic."""
    checked = checked_readings(spark, data_dir)
    return checked.where(F.col("reason").isNull()).select(*load_readings(spark, data_dir).columns)


def stray_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that do not fit their sensor's state, with the reason."""
    checked = checked_readings(spark, data_dir)
    return checked.where(F.col("reason").isNotNull()).select(
        *load_readings(spark, data_dir).columns, "reason")


def active_sensors_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count of switched-on sensors per room and their total on-time."""
    return sensors.active_sensors_per_room(history(spark, data_dir), log_end(spark, data_dir))


def sensor_disconnects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's offline episodes with reason and duration."""
    session.prepare(spark)
    return sensors.episodes(tables.connection_log(spark, data_dir))


def sensor_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily on-time and accepted readings per sensor."""
    h = history(spark, data_dir)
    checked = sensors.check_readings(load_readings(spark, data_dir), h)
    active = checked.where(F.col("reason").isNull())
    return sensors.uptime(h, active, log_end(spark, data_dir))


def silent_sensors(spark: SparkSession, data_dir: str, min_gap_seconds: float = 60.0) -> DataFrame:
    """Stretches over a minute in which a switched-on sensor sent no reading."""
    h = history(spark, data_dir)
    checked = sensors.check_readings(load_readings(spark, data_dir), h)
    return sensors.silences(h, checked, log_end(spark, data_dir), min_gap_seconds)
