"""The room controller: HVAC levels per slice, their messages and daily summaries.

For each slice of a room, in time order, heating and cooling come from the
slice's mean temperature and ventilation from its mean humidity. A metric
missing from a slice holds the previous levels; before a room's first slice all
levels are 0. Holding is a carry-forward of the last non-null level along the
room's slices, done in time chunks (see ``sequences``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions import levels as L
from thermograph.functions.time import utc_day
from thermograph.operators.sequences import fill_forward, time_chunk
from thermograph.operators.windows import ROOM_KEYS

LEVELS = ["heating", "cooling", "ventilation"]
SETTING_CHUNK_SECONDS = 6 * 3600


def settings(slices: DataFrame, limits: L.ComfortLimits = L.DEFAULT_LIMITS,
             chunk_seconds: int = SETTING_CHUNK_SECONDS) -> DataFrame:
    """Levels per room slice: ``slice_start, area, building, room, heating, cooling, ventilation``.

    ``slices`` needs ``slice_start`` and the slice means ``temperature`` and
    ``humidity``; any further columns are kept.
    """
    raw = slices.select(
        "*",
        L.heating(F.col("temperature"), limits).alias("_heating"),
        L.cooling(F.col("temperature"), limits).alias("_cooling"),
        L.ventilation(F.col("humidity"), limits).alias("_ventilation"),
        time_chunk(F.col("slice_start"), chunk_seconds).alias("_chunk"))
    held = fill_forward(raw, ROOM_KEYS, ["slice_start"], ["_heating", "_cooling", "_ventilation"],
                        "_chunk")
    extra = [c for c in slices.columns if c not in ("slice_start", *ROOM_KEYS)]
    return held.select(
        "slice_start", *ROOM_KEYS,
        *[F.coalesce(F.col(f"_{lvl}_last"), F.lit(0)).alias(lvl) for lvl in LEVELS], *extra)


def messages(settings_df: DataFrame, slice_seconds: int = 5) -> DataFrame:
    """Each setting as the controller's message on ``room/{room}/hvac``, effective at the slice end."""
    return settings_df.select(
        "area", "building",
        F.concat(F.lit("room/"), F.col("room"), F.lit("/hvac")).alias("topic"),
        L.setting_payload(F.col("heating"), F.col("ventilation"), F.col("cooling")).alias("payload"),
        (F.col("slice_start") + F.expr(f"INTERVAL {slice_seconds} SECONDS")).alias("publish_ts"))


def comfort_compliance(slices: DataFrame, limits: L.ComfortLimits = L.DEFAULT_LIMITS) -> DataFrame:
    """Share of a room's slices per UTC day whose means lie within the comfort range."""
    both = slices.where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
    in_range = (F.col("temperature").between(limits.temperature_min, limits.temperature_max)
                & (F.col("humidity") <= limits.humidity_max))
    return (both.groupBy(*ROOM_KEYS, utc_day(F.col("slice_start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("slices"),
                 F.count(F.when(in_range, 1)).alias("in_range"))
            .withColumn("share", F.col("in_range") / F.col("slices")))


def comfort_minutes(slices: DataFrame, limits: L.ComfortLimits = L.DEFAULT_LIMITS, slice_seconds: int = 5) -> DataFrame:
    """Minutes per room and UTC day with each metric outside the comfort range; null for a metric never measured."""
    def minutes(metric: str, outside):
        spent = F.count_if(outside) * F.lit(slice_seconds) / F.lit(60)
        return F.when(F.count(metric) > 0, spent).alias(f"{metric}_minutes")
    return (slices.groupBy(*ROOM_KEYS, utc_day(F.col("slice_start")).alias("day"))
            .agg(minutes("temperature", ~F.col("temperature").between(limits.temperature_min, limits.temperature_max)),
                 minutes("humidity", F.col("humidity") > limits.humidity_max)))


def level_seconds(settings_df: DataFrame, slice_seconds: int = 5) -> DataFrame:
    """Daily level-seconds of heating, cooling and ventilation per room."""
    return (settings_df.groupBy(*ROOM_KEYS, utc_day(F.col("slice_start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("slices"),
                 *[(F.sum(lvl) * F.lit(slice_seconds)).cast("long").alias(f"{lvl}_seconds")
                   for lvl in LEVELS]))
