"""Room controller jobs: slices, HVAC levels, messages and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph.operators import hvac, slices
from thermograph.plans.readings import load_readings


def room_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, 5-second tumbling slices with reading count and mean metrics."""
    return slices.room_slices(load_readings(spark, data_dir))


def room_slices_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, 5-second slices opened by the first reading after the previous slice."""
    return slices.room_slices_anchored(load_readings(spark, data_dir))


def hvac_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating, cooling and ventilation levels for every tumbling room slice."""
    s = slices.room_slices(load_readings(spark, data_dir))
    return hvac.settings(s).select("slice_start", "area", "building", "room", *hvac.LEVELS)


def hvac_settings_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating, cooling and ventilation levels for every anchored room slice."""
    s = slices.room_slices_anchored(load_readings(spark, data_dir))
    return hvac.settings(s).select("slice_start", "area", "building", "room", *hvac.LEVELS)


def hvac_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slice's setting as the controller's message on the room's hvac topic."""
    return hvac.messages(hvac_settings(spark, data_dir))


def comfort_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of each room's slices within the comfort limits."""
    return hvac.comfort_compliance(slices.room_slices(load_readings(spark, data_dir)))


def room_comfort_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per day that each room's temperature and humidity spent outside the comfort range."""
    return hvac.comfort_minutes(slices.room_slices(load_readings(spark, data_dir)))


def hvac_level_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily level-seconds of heating, cooling and ventilation per room."""
    return hvac.level_seconds(hvac_settings(spark, data_dir))
