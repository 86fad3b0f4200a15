"""Readings joined to their context: weather, HVAC setting, and the expected value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph import session
from thermograph.operators import asof, messages, model, sensors, slices
from thermograph.operators.windows import ROOM_KEYS
from thermograph.plans.readings import load_readings
from thermograph.sources import tables


def _context(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    log = tables.building_log(spark, data_dir)
    return messages.valid_weather(log), messages.valid_settings(log)


def weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its building's outdoor weather then in force (default 50 %, 22 degrees)."""
    weather, _ = _context(spark, data_dir)
    r = asof.with_weather(load_readings(spark, data_dir), weather)
    return r.select("seq", "area", "building", "room", "sensor", "event_ts", "out_humidity",
                    "out_tempc", "weather_seq")


def hvac_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its room's HVAC setting then in force (default all zero)."""
    _, settings = _context(spark, data_dir)
    r = asof.with_setting(load_readings(spark, data_dir), settings)
    return r.select("seq", "area", "building", "room", "sensor", "event_ts", "heating",
                    "ventilation", "cooling", "setting_seq")


def expected_table(spark: SparkSession, data_dir: str) -> DataFrame:
    weather, settings = _context(spark, data_dir)
    return asof.expected(load_readings(spark, data_dir), weather, settings)


def expected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading predicted from the sensor's previous reading, the weather and the setting."""
    return asof.expected_columns(expected_table(spark, data_dir))


def indoor_outdoor_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly indoor minus outdoor temperature per building."""
    weather, _ = _context(spark, data_dir)
    return asof.indoor_outdoor(asof.with_weather(load_readings(spark, data_dir), weather))


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, how far readings stray from the one-step expectation."""
    return asof.residual_summary(expected_table(spark, data_dir))


def fit_climate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of the one-step climate model, learned from the data."""
    return model.fit(spark, expected_table(spark, data_dir))


def hvac_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean change of room temperature from one slice to the next, per HVAC setting in force.

    Consecutive slices are paired by an equi-join on the room and the shifted
    slice start, not by ordering a room's slices.
    """
    _, settings = _context(spark, data_dir)
    s = slices.room_slices(load_readings(spark, data_dir)).where(F.col("temperature").isNotNull())
    earlier = s.select(*ROOM_KEYS, (F.col("slice_start") + F.expr("INTERVAL 5 SECONDS")).alias("_next"),
                       F.col("temperature").alias("_t0"))
    later = s.select(*ROOM_KEYS, F.col("slice_start").alias("_next"), F.col("temperature").alias("_t1"))
    pairs = earlier.join(later, on=ROOM_KEYS + ["_next"], how="inner")
    pairs = pairs.select(*ROOM_KEYS, F.col("_next").alias("event_ts"), F.lit(0).cast("long").alias("seq"),
                         (F.col("_t1") - F.col("_t0")).alias("delta"))
    with_setting = asof.with_setting(pairs, settings)
    return (with_setting.groupBy(*ROOM_KEYS, "heating", "cooling", "ventilation")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("delta").alias("mean_delta")))


def sensor_state_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected readings computed over active readings only (the sensor's own view)."""
    weather, settings = _context(spark, data_dir)
    log = tables.building_log(spark, data_dir)
    h = sensors.history(sensors.sensor_events(sensors.fan_out(messages.commands(log)),
                                              sensors.disconnects(tables.connection_log(spark, data_dir))))
    readings = load_readings(spark, data_dir)
    active = (sensors.check_readings(readings, h).where(F.col("reason").isNull())
              .select(*readings.columns))
    return asof.expected_columns(asof.expected(active, weather, settings))
