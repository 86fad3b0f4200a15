"""Bitmaps of fixed size that tell which rows a later exact step may leave out.

A bitmap never misses a value it was built from. Its size does not depend on the
data: more values only let more other rows pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 21  # 64 bits each, 16 MB in all


def _slot(value: Column) -> Column:
    return value.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def _bit(value: Column) -> Column:
    return F.shiftrightunsigned(value, 58).cast("int")


def marks(hashes: DataFrame) -> DataFrame:
    """Rows (slot, mask), at most ``SLOTS``, of a frame with one column of 64-bit hashes."""
    value = F.col(hashes.columns[0])
    return hashes.select(_slot(value).alias("slot"), F.call_function("shiftleft", F.lit(1).cast("long"), _bit(value))
                         .alias("mask")).groupBy("slot").agg(F.bit_or("mask").alias("mask"))


def as_array(bitmap: DataFrame) -> np.ndarray:
    """The bitmap as an array of ``SLOTS`` masks, for use inside tasks."""
    rows = bitmap.toArrow()
    out = np.zeros(SLOTS, np.int64)
    out[rows["slot"].to_numpy()] = rows["mask"].to_numpy()
    return out


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each signed 64-bit hash may be in the bitmap."""
    return (bitmap[hashes & (SLOTS - 1)] >> (hashes.view(np.uint64) >> np.uint64(58)).astype(np.int64)) & 1 == 1


def possibly_in(frame: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``frame`` whose ``column`` may occur in ``keys``; all others are left out before any shuffle.

    With ``how="left_anti"``, exactly those others.
    """
    value = F.xxhash64(frame[column])
    bitmap = marks(keys.select(F.xxhash64(column))).withColumnRenamed("slot", "_slot").withColumnRenamed("mask", "_mask")
    chosen = F.call_function("shiftright", F.col("_mask"), _bit(value)).bitwiseAND(F.lit(1)) == 1
    return frame.join(F.broadcast(bitmap), (_slot(value) == F.col("_slot")) & chosen, how)
