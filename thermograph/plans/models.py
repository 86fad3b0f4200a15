"""Learned views: room temperature forecasts and reading anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph import session
from thermograph.operators import anomaly, forecast, messages, slices
from thermograph.plans.readings import load_readings
from thermograph.sinks.tables import stored
from thermograph.sources import tables


def forecast_context(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    log = tables.building_log(spark, data_dir)
    room_slices = slices.room_slices(load_readings(spark, data_dir))
    return forecast.slice_context(room_slices, messages.valid_weather(log), messages.valid_settings(log))


def temperature_forecast(spark: SparkSession, data_dir: str, steps: int = 3) -> DataFrame:
    """Each room's temperature forecast 1..``steps`` slices ahead of every slice, with the observed value.

    Columns: area, building, room, origin_slice, step, target_slice,
    forecast_temperature, observed_temperature (null when that slice has none).
    """
    context = forecast_context(spark, data_dir).persist()
    models = [forecast.fit(forecast.training_pairs(context, step)) for step in range(1, steps + 1)]
    return forecast.forecast(context, models)


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading scored against its sensor's and its room's robust baseline."""
    decoded = stored(load_readings(spark, data_dir), session.scratch_path(spark, "scored-readings"))  # every baseline reads them
    return anomaly.scores(decoded)
