"""Approximate aggregates: quantiles, distinct counts and heavy hitters.

These use Spark's mergeable sketches (``percentile_approx`` is a
Greenwald-Khanna summary, ``approx_count_distinct`` a HyperLogLog++), so the
partial states combine map-side and a large group never has to be sorted or
held whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.time import seconds_between, utc_day, utc_hour

# Rank error of percentile_approx is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def latency_quantiles(readings: DataFrame) -> DataFrame:
    """Delivery latency (``ingest_ts - event_ts``) percentiles per building, device-stamped readings only."""
    lat = seconds_between(F.col("ingest_ts"), F.col("event_ts"))
    q = F.percentile_approx(lat, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (readings.where("device_time")
            .groupBy("area", "building")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("area", "building", "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def distinct_sensors(readings: DataFrame) -> DataFrame:
    """Estimated distinct (building, sensor) pairs reporting per area and UTC hour."""
    return (readings.groupBy("area", utc_hour(F.col("event_ts")).alias("hour_start"))
            .agg(F.approx_count_distinct(F.struct("building", "sensor"), DISTINCT_RSD)
                 .cast("double").alias("sensors_estimate")))


def room_temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Daily 5th, 50th and 95th temperature percentiles per room."""
    t = F.col("temperature").cast("double")
    q = F.percentile_approx(t, [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (readings.where(F.col("temperature").isNotNull())
            .groupBy("area", "building", "room", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("area", "building", "room", "day", "readings", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def heavy_hitter_rooms(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per UTC day, the rooms producing at least ``min_share`` of the day's readings.

    Per-room daily counts are a map-side-combined aggregation whose output has
    one row per room and day, so exact counts cost no more than a sketch here;
    the reported estimate is exact.
    """
    per_room = (readings.groupBy(utc_day(F.col("event_ts")).alias("day"), "area", "building", "room")
                .agg(F.count(F.lit(1)).alias("readings_estimate")))
    per_day = per_room.groupBy("day").agg(F.sum("readings_estimate").alias("_day_total"))
    share = F.col("readings_estimate") / F.col("_day_total")
    return (per_room.join(per_day, on="day")
            .select("day", "area", "building", "room", "readings_estimate", share.alias("share"))
            .where(F.col("share") >= min_share))
