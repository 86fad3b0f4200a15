"""Room temperature forecasts over 5-second slices.

For every number of slices ahead, a linear model is learned from pairs of slices
of a room that are so far apart:

    T(later) = a T(now) + b outdoor + c heating + d cooling + e

with the outdoor temperature and the HVAC levels in force at the end of the
current slice. Sensors now and then report impossible values such as 1e30, which
would decide a least-squares fit alone, so the model learns from plausible pairs
only. It is used if its median error over all pairs is smaller than that of
repeating the last value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.operators import asof
from thermograph.operators.model import least_squares
from thermograph.operators.windows import ROOM_KEYS

FEATURES = ["temperature", "out_tempc", "heating", "cooling", "one"]
PERSISTENCE = np.array([1.0, 0.0, 0.0, 0.0, 0.0])
PLAUSIBLE = (-39.0, 60.0)  # degrees; sensors report -40 and 85 when they fail


def slice_context(room_slices: DataFrame, weather: DataFrame, settings: DataFrame) -> DataFrame:
    """Slices with a temperature, with the weather and setting in force at the slice end."""
    s = room_slices.where(F.col("temperature").isNotNull()).select(
        *ROOM_KEYS, "slice_start", "temperature",
        (F.col("slice_start") + F.expr("INTERVAL 5 SECONDS")).alias("event_ts"),
        F.lit(0).cast("long").alias("seq"))
    s = asof.with_weather(s, weather)
    s = asof.with_setting(s, settings)
    return s.select(*ROOM_KEYS, "slice_start", "temperature", "out_tempc",
                    F.col("heating").cast("double").alias("heating"),
                    F.col("cooling").cast("double").alias("cooling"), F.lit(1.0).alias("one"))


def training_pairs(context: DataFrame, step: int = 1) -> DataFrame:
    """Each slice with the temperature ``step`` slices later in the same room, by an equi-join."""
    later = context.select(*ROOM_KEYS, (F.col("slice_start") - F.make_interval(secs=F.lit(5 * step))).alias("slice_start"),
                           F.col("temperature").alias("next_temperature"))
    return context.join(later, on=ROOM_KEYS + ["slice_start"], how="inner")


def plausible(pairs: DataFrame) -> DataFrame:
    """The pairs whose temperatures a room and its surroundings can have."""
    low, high = PLAUSIBLE
    return pairs.where(" AND ".join(f"{c} > {low} AND {c} < {high}"
                                    for c in ("temperature", "next_temperature", "out_tempc")))


def predicted(coef: np.ndarray) -> Column:
    """The model's temperature for a slice with its context."""
    return sum((F.lit(float(c)) * F.col(f) for c, f in zip(coef, FEATURES)), F.lit(0.0))


def fit(pairs: DataFrame) -> np.ndarray:
    """Coefficients of the model with the smaller median error over all pairs: fitted or persistence."""
    fitted, n = least_squares(plausible(pairs), [F.col(c) for c in FEATURES], F.col("next_temperature"))
    if not n:
        return PERSISTENCE
    error = lambda coef: F.percentile_approx(F.abs(predicted(coef) - F.col("next_temperature")), 0.5, 10000)
    ours, last = pairs.agg(error(fitted), error(PERSISTENCE)).first()
    return fitted if ours < last else PERSISTENCE


def forecast(context: DataFrame, models: list[np.ndarray]) -> DataFrame:
    """Forecasts for every slice, the k-th model's k slices ahead, joined to the observed mean when known."""
    preds = [F.struct(F.lit(step).alias("step"), predicted(coef).alias("forecast"))
             for step, coef in enumerate(models, 1)]
    out = context.select(*ROOM_KEYS, F.col("slice_start").alias("origin_slice"),
                         F.explode(F.array(*preds)).alias("_f"))
    out = out.select(*ROOM_KEYS, "origin_slice", F.col("_f.step").alias("step"),
                     (F.col("origin_slice") + F.make_interval(secs=F.col("_f.step") * 5)).alias("target_slice"),
                     F.col("_f.forecast").alias("forecast_temperature"))
    observed = context.select(*ROOM_KEYS, F.col("slice_start").alias("target_slice"),
                              F.col("temperature").alias("observed_temperature"))
    return out.join(observed, on=ROOM_KEYS + ["target_slice"], how="left")
