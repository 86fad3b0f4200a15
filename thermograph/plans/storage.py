"""Jobs that write tables: landing the raw log, readings by date, window backfills, sensor state."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph import session
from thermograph.operators import decode, messages, sensors, windows
from thermograph.sinks.state import SensorStateTable
from thermograph.sinks.tables import merge_on_key, overwrite_partitions, replace_days, stored
from thermograph.sources import tables

BACKFILL_OUTPUTS = [(level, horizon) for level in ("room", "building") for horizon in windows.HORIZONS]


def land_files(spark: SparkSession, files: str | list[str], table_path: str) -> None:
    """Land measure-log files into the landed table, one row per broker record.

    Files are read with the fixed envelope schema; copies of a record (same
    ``seq``) land once, and landing the same or overlapping files again adds
    nothing. The table is partitioned by the UTC date of ``ingest_ts``.
    """
    batch = (spark.read.schema(tables.MEASURE_LOG_SCHEMA).parquet(*([files] if isinstance(files, str) else files))
             .withColumn("ingest_date", F.to_date("ingest_ts")))
    merge_on_key(spark, batch, table_path, "seq", "ingest_date")


def land_measure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the measure log into a fresh table (twice, to show a replay adds nothing) and return it."""
    session.prepare(spark)
    target = session.scratch_path(spark, "landed-measure-log")
    source = tables.table_path(data_dir, "measure_log")
    land_files(spark, source, target)
    land_files(spark, source, target)
    return spark.read.parquet(target).select("seq", "key", "value", "ingest_ts", "ingest_date")


def write_readings_by_date(readings: DataFrame, rejects: DataFrame, table_path: str,
                           rejects_path: str) -> None:
    """Write readings partitioned by UTC event date, replacing only the dates present, and rejects beside."""
    overwrite_partitions(readings.withColumn("event_date", F.to_date("event_ts")), table_path, ["event_date"])
    overwrite_partitions(rejects.withColumn("ingest_date", F.to_date("ingest_ts")), rejects_path,
                         ["ingest_date"])


def store_readings_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write decoded readings by event date (rejects beside them) and return the table."""
    session.prepare(spark)
    root = session.scratch_path(spark, "readings-by-date")
    log = tables.measure_log(spark, data_dir)
    write_readings_by_date(decode.readings(log), decode.rejects(log), f"{root}/readings", f"{root}/rejects")
    return spark.read.parquet(f"{root}/readings").select(*decode.READING_COLUMNS, "event_date")


def backfill_windows(readings: DataFrame, first_day: date, last_day: date, root: str) -> DataFrame:
    """Recompute the six window outputs for windows starting within ``[first_day, last_day]``.

    Only readings that those windows hold are read; the last ones reach past
    midnight by their size. Each output is written to ``root/{horizon}_per_{level}``
    partitioned by the UTC day of ``window_start``; rerunning a day replaces that
    day in every table and nothing else. Returns the union of what was written.
    """
    start_of = lambda day: (day - date(1970, 1, 1)).days * 86400  # whole seconds reach any day, the last one included
    lo, hi = start_of(first_day), start_of(last_day) + 86400
    longest = max(size for size, _ in windows.HORIZONS.values())
    at = F.unix_seconds("event_ts")
    needed = readings.where((at >= lo) & (at < hi + longest)).persist()
    parts = []
    for level, horizon in BACKFILL_OUTPUTS:
        size, slide = windows.HORIZONS[horizon]
        means = windows.window_means(needed, windows.LEVEL_KEYS[level], size, slide) \
            .where((F.col("window_start") >= lo) & (F.col("window_start") < hi)) \
            .withColumn("window_day", F.to_date(F.timestamp_seconds("window_start")))
        written = replace_days(means, f"{root}/{horizon}_per_{level}", "window_day", first_day, last_day)
        room = F.col("room") if level == "room" else F.lit(None).cast("string")
        parts.append(written.select(F.lit(level).alias("level"), F.lit(horizon).alias("horizon"),
                                    "window_start", "window_end", "area", "building", room.alias("room"),
                                    "humidity", "temperature"))
    needed.unpersist()
    return reduce(DataFrame.unionByName, parts)


def backfill_window_tables(spark: SparkSession, data_dir: str, first_day: date | None = None,
                           last_day: date | None = None) -> DataFrame:
    """Backfill the six window tables for a range of UTC days (default: every day with readings)."""
    session.prepare(spark)
    root = session.scratch_path(spark, "window-backfill")
    readings = stored(decode.readings(tables.measure_log(spark, data_dir)), f"{root}/readings")
    if first_day is None or last_day is None:
        bounds = readings.agg(F.min(F.to_date("event_ts")), F.max(F.to_date("event_ts"))).first()
        first_day = first_day or bounds[0]
        last_day = last_day or bounds[1]
    return backfill_windows(readings, first_day, last_day, root)


def upsert_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed commands and disconnects into a fresh sensor-state table and return it."""
    session.prepare(spark)
    table = SensorStateTable(session.scratch_path(spark, "sensor-state"))
    commands = messages.commands(tables.building_log(spark, data_dir))
    dis = sensors.disconnects(tables.connection_log(spark, data_dir))
    table.merge(spark, commands, dis)
    return table.current(spark)
