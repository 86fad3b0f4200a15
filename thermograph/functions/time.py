"""Time bucketing helpers on microsecond timestamps.

Windows are aligned to the Unix epoch. Bucket numbers use ``floor`` so that
timestamps before 1970 (a device clock gone wrong) fall into the right bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long epoch-aligned bucket holding ``ts``, in epoch seconds."""
    return (F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS)) * F.lit(seconds)).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as (fractional) epoch seconds."""
    return F.unix_micros(ts) / F.lit(float(MICROS))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return F.date_trunc("hour", ts)
