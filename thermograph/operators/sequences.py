"""Ordered carry-forward without putting a whole key into one task.

Several rules read "the latest non-null value so far" along a key's timeline:
levels held while a metric is missing, a sensor's previous reading, the power
state before a command. A window partitioned by the key alone would sort the
key's whole history in one task, and one room or building can hold a large
share of all rows. Instead the timeline is cut into time chunks:

1. within each ``(key, chunk)``, a running ``last(value, ignorenulls)``;
2. per ``(key, chunk)``, the chunk's final non-null value (one small row);
3. over those small rows, per key, the last value of all earlier chunks;
4. each row takes its in-chunk value, else the carried one.

The timeline is written out first, because steps 1 and 2 both read it and several
carry-forwards may follow each other: otherwise each of them would double the work
of all before it. Step 1 partitions by ``(key, chunk)``; step 4 joins a table with
one row per chunk on the same columns, so the large side keeps its partitioning and
the join adds no shuffle of it (adaptive execution broadcasts the small side when
it measures small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermograph import session
from thermograph.functions.time import epoch_floor
from thermograph.sinks.tables import stored

DEFAULT_CHUNK_SECONDS = 3600


def time_chunk(ts: Column, seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Chunk number of a timestamp: the epoch-aligned ``seconds``-long bucket start."""
    return epoch_floor(ts, seconds)


def seq_chunk(seq: Column, size: int = 100_000) -> Column:
    """Chunk number of a sequence number: consecutive blocks of ``size`` values."""
    return F.floor(seq / F.lit(size)).cast("long")


def fill_forward(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                 chunk: str, inclusive: bool = True, suffix: str = "_last") -> DataFrame:
    """Add ``{value}{suffix}``: the latest non-null value of the key up to each row.

    ``order`` sorts rows within a key and must be consistent with ``chunk`` (a
    later chunk never holds an earlier row). With ``inclusive`` the row's own
    value counts; otherwise only strictly earlier rows do. Rows with equal
    ``order`` values have no defined order between them, so ``order`` should
    end with a unique column.
    """
    df = stored(df, session.scratch_path(df.sparkSession, "timeline"))
    part = keys + [chunk]
    frame = (Window.partitionBy(*part).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    with_local = df.select("*", *[F.last(v, ignorenulls=True).over(frame).alias(f"_in_{v}")
                                  for v in values])
    position = F.struct(*order)
    chunk_last = df.groupBy(*part).agg(
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), position)).alias(f"_end_{v}")
          for v in values])
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_last.select(*part, *[F.last(f"_end_{v}", ignorenulls=True).over(earlier)
                                         .alias(f"_carry_{v}") for v in values])
    joined = with_local.join(carried, on=part, how="left")
    return joined.select(
        *df.columns,
        *[F.coalesce(F.col(f"_in_{v}"), F.col(f"_carry_{v}")).alias(f"{v}{suffix}") for v in values])


def running_max(df: DataFrame, keys: list[str], order: list[str], value: str, chunk: str,
                inclusive: bool = True, name: str | None = None) -> DataFrame:
    """Add the running maximum of ``value`` along ``order`` per key, chunk by chunk.

    Same plan as ``fill_forward``: a window per ``(key, chunk)``, one small row
    per chunk with its maximum, and a carry of the earlier chunks' maximum. With
    no ``keys`` the carry runs over the small per-chunk table only.
    """
    name = name or f"{value}_max"
    df = stored(df, session.scratch_path(df.sparkSession, "timeline"))
    part = keys + [chunk]
    frame = (Window.partitionBy(*part).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = df.select("*", F.max(value).over(frame).alias("_in_max"))
    chunk_max = df.groupBy(*part).agg(F.max(value).alias("_end_max"))
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(*part, F.max("_end_max").over(earlier).alias("_carry_max"))
    joined = local.join(carried, on=part, how="left")
    return joined.select(*df.columns, F.greatest("_in_max", "_carry_max").alias(name))
