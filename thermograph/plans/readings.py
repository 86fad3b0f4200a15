"""Jobs over the measure log: decoding, quarantine and windowed means.

Every job takes the Spark session and the folder holding the landed logs and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph import session
from thermograph.operators import decode, windows
from thermograph.sinks.tables import stored
from thermograph.sources import tables


def load_readings(spark: SparkSession, data_dir: str, with_device_time: bool = False) -> DataFrame:
    """Typed readings of the measure log (one per distinct broker record)."""
    session.prepare(spark)
    return decode.readings(tables.measure_log(spark, data_dir), with_device_time=with_device_time)


def decode_measures(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Decode measure messages into readings: location, metrics and event time.

    All other messages go to the table ``quarantine`` (see :func:`measure_rejects`).
    """
    measure_rejects(spark, data_dir, quarantine)
    return load_readings(spark, data_dir)


def measure_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Measure messages that cannot become readings, with ``bad_key`` or ``bad_payload``.

    They are written to the table ``quarantine``, by default a fresh one below the
    checkpoint root, and read from there.
    """
    session.prepare(spark)
    return stored(decode.rejects(tables.measure_log(spark, data_dir)), quarantine or session.scratch_path(spark, "measure-rejects"))


def decode_zero_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in decoding that reads a missing or unusable metric as 0.0."""
    session.prepare(spark)
    return decode.readings(tables.measure_log(spark, data_dir), zero_default=True)


def parse_topic_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct measure topic with the location it names, or marked invalid."""
    session.prepare(spark)
    return decode.topic_locations(tables.measure_log(spark, data_dir))


def encode_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings encoded back into measure messages, to replay a table as a feed."""
    return decode.encode(load_readings(spark, data_dir))


def _window_job(keys: list[str], horizon: str):
    size, slide = windows.HORIZONS[horizon]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return windows.window_means(load_readings(spark, data_dir), keys, size, slide)

    return job


hourly_per_room = _window_job(windows.ROOM_KEYS, "hourly")
hourly_per_room.__doc__ = "Mean humidity and temperature per room, 10 s windows sliding every 2 s."
daily_per_room = _window_job(windows.ROOM_KEYS, "daily")
daily_per_room.__doc__ = "Mean humidity and temperature per room, 60 s windows sliding every 10 s."
weekly_per_room = _window_job(windows.ROOM_KEYS, "weekly")
weekly_per_room.__doc__ = "Mean humidity and temperature per room, 600 s windows sliding every 60 s."
hourly_per_building = _window_job(windows.BUILDING_KEYS, "hourly")
hourly_per_building.__doc__ = "Mean humidity and temperature per building, 10 s windows every 2 s."
daily_per_building = _window_job(windows.BUILDING_KEYS, "daily")
daily_per_building.__doc__ = "Mean humidity and temperature per building, 60 s windows every 10 s."
weekly_per_building = _window_job(windows.BUILDING_KEYS, "weekly")
weekly_per_building.__doc__ = "Mean humidity and temperature per building, 600 s windows every 60 s."
hourly_per_area = _window_job(windows.AREA_KEYS, "hourly")
hourly_per_area.__doc__ = "Mean humidity and temperature per area, 10 s windows every 2 s."
daily_per_area = _window_job(windows.AREA_KEYS, "daily")
daily_per_area.__doc__ = "Mean humidity and temperature per area, 60 s windows every 10 s."
weekly_per_area = _window_job(windows.AREA_KEYS, "weekly")
weekly_per_area.__doc__ = "Mean humidity and temperature per area, 600 s windows every 60 s."


def all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine windowed means in one table, from one pass over the readings."""
    return windows.all_levels(load_readings(spark, data_dir))


def calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling UTC hour, day and Monday-based week means per room."""
    return windows.calendar_windows(load_readings(spark, data_dir))


def daily_from_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global 60 s means sliding every 10 s, summed from 10 s panes."""
    return windows.global_window_means(load_readings(spark, data_dir), 60, 10, 10)


def weekly_from_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global 600 s means sliding every 10 s, summed from 10 s panes."""
    return windows.global_window_means(load_readings(spark, data_dir), 600, 10, 10)

