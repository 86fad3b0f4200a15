"""Data-quality and sketch jobs over the measure feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph import session
from thermograph.operators import quality, sketches
from thermograph.plans.readings import load_readings
from thermograph.sources import tables


def stuck_sensors(spark: SparkSession, data_dir: str, min_readings: int = 12) -> DataFrame:
    """Runs of at least ``min_readings`` identical consecutive readings of one sensor."""
    return quality.stuck_runs(load_readings(spark, data_dir), min_readings)


def redelivery_candidates(spark: SparkSession, data_dir: str, within_seconds: float = 10.0) -> DataFrame:
    """Messages repeating an earlier identical message of the same topic within ten seconds."""
    session.prepare(spark)
    return quality.redeliveries(tables.measure_log(spark, data_dir), within_seconds)


def event_time_outliers(spark: SparkSession, data_dir: str, limit_seconds: float = 3600.0) -> DataFrame:
    """Device-stamped readings whose time is more than an hour from their arrival."""
    return quality.clock_outliers(load_readings(spark, data_dir, with_device_time=True), limit_seconds)


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings behind the event-time watermark at their arrival."""
    return quality.late_rows(load_readings(spark, data_dir))


def building_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings, sensors, rooms and metric ranges per building."""
    return quality.building_daily_summary(load_readings(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delivery-latency percentiles per building."""
    return sketches.latency_quantiles(load_readings(spark, data_dir, with_device_time=True))


def approx_distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sensors reporting per area and hour."""
    return sketches.distinct_sensors(load_readings(spark, data_dir))


def approx_room_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily temperature percentiles per room."""
    return sketches.room_temperature_quantiles(load_readings(spark, data_dir))


def heavy_hitter_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, rooms producing at least one percent of all readings."""
    return sketches.heavy_hitter_rooms(load_readings(spark, data_dir))
