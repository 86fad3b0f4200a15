"""Windowed means of temperature and humidity.

Sliding windows are computed from panes: readings are first summed into
epoch-aligned panes whose length divides both the window size and the slide,
and only those partial sums are copied into the windows that contain them.
Copying a pane instead of every reading keeps the expansion (5, 6, 10 or 60
copies) off the raw data, and the first aggregation is combined map-side before
its shuffle. Every mean is a sum divided by a count of non-null values, so
coarser levels (building over rooms, area over buildings, a day over its hours)
reuse finer partial sums and still weight every reading equally -- never a mean
of means.
"""

from __future__ import annotations

from math import gcd

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph import session
from thermograph.functions.time import epoch_floor
from thermograph.sinks.tables import stored

ROOM_KEYS = ["area", "building", "room"]
BUILDING_KEYS = ["area", "building"]
AREA_KEYS = ["area"]
LEVEL_KEYS = {"room": ROOM_KEYS, "building": BUILDING_KEYS, "area": AREA_KEYS}

# The three horizons as (window size, slide) in seconds.
HORIZONS = {"hourly": (10, 2), "daily": (60, 10), "weekly": (600, 60)}

SUM_COLUMNS = ["readings", "sum_humidity", "n_humidity", "sum_temperature", "n_temperature"]

# Panes are gathered by stretches of this length, a multiple of every slide.
STRETCH_SECONDS = 3600
_WINDOW_SUMS = ("level string, horizon string, window_start long, window_end long, area string, building string, "
                "room string, readings long, sum_humidity double, n_humidity long, sum_temperature double, "
                "n_temperature long")


def partial_sums(df: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    """Per key and bucket: reading count and the sum and count of each non-null metric."""
    return (df.groupBy(*keys, bucket.alias("pane"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("humidity").cast("double")).alias("sum_humidity"),
                 F.count("humidity").alias("n_humidity"),
                 F.sum(F.col("temperature").cast("double")).alias("sum_temperature"),
                 F.count("temperature").alias("n_temperature")))


def merge_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add up partial sums that share the given keys."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def means(df: DataFrame) -> list[Column]:
    """Mean humidity and temperature from partial sums; null when a metric has no value."""
    return [F.try_divide("sum_humidity", "n_humidity").alias("humidity"),
            F.try_divide("sum_temperature", "n_temperature").alias("temperature")]


def reading_panes(readings: DataFrame, keys: list[str], pane_seconds: int) -> DataFrame:
    """Partial sums of readings per key and ``pane_seconds``-long epoch pane."""
    return partial_sums(readings, keys, epoch_floor(F.col("event_ts"), pane_seconds))


def coarsen(panes: DataFrame, keys: list[str], pane_seconds: int) -> DataFrame:
    """Regroup partial sums into coarser panes (and possibly fewer keys)."""
    regrouped = panes.withColumn("pane", F.floor(F.col("pane") / pane_seconds).cast("long")
                                 * F.lit(pane_seconds))
    return merge_sums(regrouped, keys + ["pane"])


def expand_to_windows(panes: DataFrame, size: int, slide: int, pane_seconds: int) -> DataFrame:
    """Copy each pane into every sliding window that fully contains it.

    Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide``.
    Adds ``window_start``; the pane column is dropped.
    """
    copies = -(-size // slide)
    last_start = F.floor(F.col("pane") / slide).cast("long") * F.lit(slide)
    # Plain arithmetic per copy (no lambda) keeps the expansion in generated code.
    starts = F.array(*[last_start - F.lit(i * slide) for i in range(copies)])
    expanded = panes.withColumn("window_start", F.explode(starts))
    return (expanded
            .where(F.col("window_start") + F.lit(size) >= F.col("pane") + F.lit(pane_seconds))
            .drop("pane"))


def sliding_sums(panes: DataFrame, keys: list[str], size: int, slide: int,
                 pane_seconds: int) -> DataFrame:
    """Partial sums per key and sliding window, from pane sums."""
    windows = expand_to_windows(panes, size, slide, pane_seconds)
    return merge_sums(windows, keys + ["window_start"])


def pane_length(size: int, slide: int) -> int:
    """Longest pane that tiles both the window and the slide."""
    return gcd(size, slide)


def window_means(readings: DataFrame, keys: list[str], size: int, slide: int,
                 with_count: bool = False) -> DataFrame:
    """Mean humidity and temperature per key in sliding ``size``/``slide`` windows.

    Returns ``window_start, window_end`` (epoch seconds), the keys, optionally
    ``readings``, then ``humidity, temperature``. Windows without readings have
    no row.
    """
    pane = pane_length(size, slide)
    sums = sliding_sums(reading_panes(readings, keys, pane), keys, size, slide, pane)
    extra = ["readings"] if with_count else []
    return sums.select(
        "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
        *keys, *extra, *means(sums))


def _summed(slots: np.ndarray, sums: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct slots in order, and each of the columns summed per slot."""
    distinct, at = np.unique(slots, return_inverse=True)
    add = lambda c: np.bincount(at, c, len(distinct)).astype(c.dtype)  # counts are far below 2^53, so doubles hold them
    return distinct, [add(c) for c in sums]


def _windows_of_stretch(key: tuple[pa.Scalar, ...], panes: pa.Table) -> pa.Table:
    """All windows that start in one stretch of time: of a building and its rooms, or of an area."""
    whole, area, building, stretch = key
    first = stretch.as_py() * STRETCH_SECONDS
    room = pa.compute.dictionary_encode(panes["room"].combine_chunks(), null_encoding="encode")
    rooms = room.indices.to_numpy().astype(np.int64)
    pane = panes["pane"].to_numpy() - first
    sums = [panes[c].fill_null(0).to_numpy() for c in SUM_COLUMNS]
    out = []
    for horizon, (size, slide) in HORIZONS.items():
        copies = size // slide
        width = STRETCH_SECONDS // slide + 2 * copies  # slots of a room, with a margin on either side
        near = pane < STRETCH_SECONDS + size  # later panes are in no window of this length
        slot = pane[near] // slide + copies
        for level in ("room", "building") if whole.as_py() == "building" else ("area",):
            slots, totals = _summed(rooms[near] * width + slot if level == "room" else slot, [c[near] for c in sums])
            starts, totals = _summed((slots[:, None] - np.arange(copies)).ravel(), [np.repeat(c, copies) for c in totals])
            start = (starts % width - copies) * slide
            here = (start >= 0) & (start < STRETCH_SECONDS)
            n = int(here.sum())
            names = room.dictionary.take(pa.array(starts[here] // width)) if level == "room" else pa.nulls(n, pa.string())
            out.append(pa.table({
                "level": pa.repeat(level, n), "horizon": pa.repeat(horizon, n), "window_start": start[here] + first,
                "window_end": start[here] + first + size, "area": pa.repeat(area, n), "building": pa.repeat(building, n),
                "room": names, **{c: v[here] for c, v in zip(SUM_COLUMNS, totals)}}))
    return pa.concat_tables(out)


def all_levels(readings: DataFrame) -> DataFrame:
    """All nine windowed means (three horizons by room, building and area) in one table.

    1. Readings are summed into 2-second room panes (combined map-side), and these
       into panes of the areas.
    2. A building's panes are gathered by stretches of time, and all windows of its
       rooms and of itself that start in a stretch are summed there, as arrays; so
       are an area's. A pane near the start of a stretch also goes to the one before,
       whose last windows reach it. However many readings a room has, a stretch
       holds a bounded number of its panes.

    Keys not in a level are null.
    """
    panes = reading_panes(readings, ROOM_KEYS, 2)
    panes = stored(panes, session.scratch_path(readings.sparkSession, "room-panes"))  # the areas read them as well
    nothing = F.lit(None).cast("string")
    areas = merge_sums(panes, ["area", "pane"]).withColumns({"building": nothing, "room": nothing, "whole": F.lit("area")})
    longest = max(size for size, _ in HORIZONS.values())
    stretch = lambda t: F.floor(t / F.lit(STRETCH_SECONDS)).cast("long")
    own, earlier = stretch(F.col("pane")), stretch(F.col("pane") - F.lit(longest))
    placed = panes.withColumn("whole", F.lit("building")).unionByName(areas).select(
        "*", F.explode(F.when(own == earlier, F.array(own)).otherwise(F.array(earlier, own))).alias("stretch"))
    sums = placed.groupBy("whole", *BUILDING_KEYS, "stretch").applyInArrow(_windows_of_stretch, _WINDOW_SUMS)
    return sums.select("level", "horizon", "window_start", "window_end", "area", "building", "room", "readings", *means(sums))


def calendar_windows(readings: DataFrame, keys: list[str] = ROOM_KEYS) -> DataFrame:
    """Tumbling UTC hour, day and Monday-based week means per key.

    Hours are aggregated from the readings; days from hours and weeks from days,
    so the readings are aggregated once.
    """
    hours = partial_sums(readings, keys, F.date_trunc("hour", F.col("event_ts")))
    days = merge_sums(hours.withColumn("pane", F.date_trunc("day", F.col("pane"))), keys + ["pane"])
    weeks = merge_sums(days.withColumn("pane", F.date_trunc("week", F.col("pane"))), keys + ["pane"])
    parts = []
    for horizon, df, step in (("hour", hours, "INTERVAL 1 HOUR"), ("day", days, "INTERVAL 1 DAY"),
                              ("week", weeks, "INTERVAL 7 DAYS")):
        parts.append(df.select(
            F.lit(horizon).alias("horizon"), F.col("pane").alias("window_start"),
            (F.col("pane") + F.expr(step)).alias("window_end"),
            *keys, "readings", *means(df)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def global_window_means(readings: DataFrame, size: int, slide: int, pane_seconds: int) -> DataFrame:
    """Sliding means over all readings together, built from ``pane_seconds`` partial sums.

    Each reading is summed into exactly one pane, and each pane counted once per
    window containing it, so re-averaging overlapping windows never counts a
    reading twice.
    """
    if size % pane_seconds or slide % pane_seconds:
        raise ValueError("the pane length must divide both the window size and the slide")
    panes = reading_panes(readings, [], pane_seconds)
    sums = sliding_sums(panes, [], size, slide, pane_seconds)
    return sums.select("window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                       "readings", *means(sums))
