"""Reading anomaly scores against each sensor's and each room's usual values.

Each reading is scored by robust z-scores: its distance from the median of its
sensor (and of its room), divided by 1.4826 times the median absolute
deviation, or by a least spread where the values hardly vary. Medians and deviations come from ``percentile_approx`` sketches, so
impossible values such as 1e30 do not distort the baseline they are judged by,
and a room holding a large share of the readings is summarised without being
sorted in one task. The score is the largest absolute z-score of the reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph import session
from thermograph.sinks.tables import stored

ACCURACY = 10000
MAD_SCALE = 1.4826
METRICS = ["temperature", "humidity"]
LEAST_SPREAD = {"temperature": 0.1, "humidity": 0.5}


def _medians(readings: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return readings.groupBy(*keys).agg(
        *[F.percentile_approx(F.col(m).cast("double"), 0.5, ACCURACY).alias(f"{prefix}_{m}_median")
          for m in METRICS])


def _spreads(readings: DataFrame, medians: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    dev = readings.join(medians, on=keys)
    return dev.groupBy(*keys).agg(
        *[F.percentile_approx(F.abs(F.col(m).cast("double") - F.col(f"{prefix}_{m}_median")), 0.5, ACCURACY)
          .alias(f"{prefix}_{m}_mad") for m in METRICS])


def _baseline(readings: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    med = stored(_medians(readings, keys, prefix), session.scratch_path(readings.sparkSession, "medians"))
    return med.join(_spreads(readings, med, keys, prefix), on=keys)


def _z(value, median, mad, least):
    return (value - median) / F.greatest(F.lit(MAD_SCALE) * mad, F.lit(least))


def scores(readings: DataFrame) -> DataFrame:
    """Each reading with sensor- and room-level robust z-scores and their largest absolute value."""
    sensor_keys = ["area", "building", "sensor"]
    room_keys = ["area", "building", "room"]
    r = (readings.join(_baseline(readings, sensor_keys, "s"), on=sensor_keys)
         .join(_baseline(readings, room_keys, "r"), on=room_keys))
    zs = []
    for prefix, level in (("s", "sensor"), ("r", "room")):
        for m in METRICS:
            zs.append(_z(F.col(m).cast("double"), F.col(f"{prefix}_{m}_median"), F.col(f"{prefix}_{m}_mad"),
                         LEAST_SPREAD[m]).alias(f"{level}_z_{m}"))
    scored = r.select("seq", "area", "building", "room", "sensor", "event_ts",
                      F.col("temperature").cast("double").alias("temperature"),
                      F.col("humidity").cast("double").alias("humidity"), *zs)
    zcols = [f"{lvl}_z_{m}" for lvl in ("sensor", "room") for m in METRICS]
    return scored.withColumn("score", F.greatest(*[F.abs(F.col(c)) for c in zcols]))
