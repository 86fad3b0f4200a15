"""A daily report of every room, kept up to date as files of the measure log land.

Newly landed readings are summed by room and slice. Each room's timeline (``timeline``)
takes them in, day by day, and reports the days that change: the day of a late
reading, and later days whose first slices still held a level from it. Only the rows
of these rooms and days are replaced in the report.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from thermograph import session
from thermograph.functions import levels as L
from thermograph.functions.time import epoch_floor
from thermograph.operators import decode
from thermograph.operators.windows import ROOM_KEYS, partial_sums
from thermograph.sinks.tables import overwrite_partitions, publish_batch, read_or_none
from thermograph.sources.tables import MEASURE_LOG_SCHEMA
from thermograph.streaming.control import NO_SUMS, SECONDS, SUMS, next_levels, sums_of
from thermograph.streaming.feeds import Endpoint, read_feed
from thermograph.streaming.timeline import Timeline

REPORT = ("area string, building string, room string, day date, readings long, sensors long, temperature double, "
          "humidity double, temperature_minutes double, humidity_minutes double, heating_seconds long, "
          "cooling_seconds long, ventilation_seconds long")
REPORT_COLUMNS = [c.split()[0] for c in REPORT.split(", ")]
DAY = 86400
NOTHING = NO_SUMS, frozenset()


def _add(a: tuple, b: tuple) -> tuple:
    """A slice's sums and sensors from two batches."""
    return tuple(map(sum, zip(a[0], b[0]))), a[1] | b[1]


class RoomDays(Timeline):
    """One room's slices by day, and the report row of each day."""

    start = (0, 0, 0)

    def __init__(self, limits: L.ComfortLimits):
        self.limits = limits

    def merge(self, known: dict, fresh: dict) -> dict:
        return known | {pane: _add(value, known.get(pane, NOTHING)) for pane, value in fresh.items()}

    def follow(self, events: dict, situation: tuple) -> tuple[dict, tuple]:
        demand = [0, 0, 0]
        for _, (sums, _) in sorted(events.items()):
            situation = next_levels(sums, situation, self.limits)
            demand = [d + SECONDS * level for d, level in zip(demand, situation)]
        readings, humidity, n_humidity, temperature, n_temperature = map(sum, zip(*(sums for sums, _ in events.values())))
        warmth = [sums[3] / sums[4] for sums, _ in events.values() if sums[4]]
        damp = [sums[1] / sums[2] for sums, _ in events.values() if sums[2]]
        minutes = lambda outside: sum(outside) * SECONDS / 60 if outside else None
        row = (readings, len(frozenset().union(*(sensors for _, sensors in events.values()))),
               temperature / n_temperature if n_temperature else None, humidity / n_humidity if n_humidity else None,
               minutes([not self.limits.temperature_min <= t <= self.limits.temperature_max for t in warmth]),
               minutes([h > self.limits.humidity_max for h in damp]), *demand)
        return {min(events) // DAY: row}, situation

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        fresh = defaultdict(dict)
        for r in rows:
            day, sums = fresh[r.pane // DAY], sums_of(r)
            day[r.pane] = _add((sums, frozenset(r.sensors)), day.get(r.pane, NOTHING))
        for day, row in self.update(fresh)[1]:
            yield Row(**dict(zip(REPORT_COLUMNS, (*key, date(1970, 1, 1) + timedelta(days=day), *row))))


def _sum_slices(root: str):
    """A micro-batch handler that sums readings, with their sensors, by room and slice."""
    def process(batch: DataFrame, batch_id: int) -> None:
        readings = decode.readings(batch)
        pane = epoch_floor(F.col("event_ts"), SECONDS)
        sensors = readings.groupBy(*ROOM_KEYS, pane.alias("pane")).agg(F.collect_set("sensor").alias("sensors"))
        publish_batch(partial_sums(readings, ROOM_KEYS, pane).join(sensors, [*ROOM_KEYS, "pane"]), f"{root}/sums", batch_id)
    return process


def _replace_rows(path: str):
    """A micro-batch handler that puts changed rows into the report, in place of the same rooms' and days' old ones."""
    def process(batch: DataFrame, batch_id: int) -> None:
        session.checkpoint_root(batch.sparkSession)
        changed = batch.checkpoint()
        report = read_or_none(batch.sparkSession, path)
        if report is not None:
            days = [r.day for r in changed.select("day").distinct().collect()]
            kept = report.where(F.col("day").isin(days)).join(changed, [*ROOM_KEYS, "day"], "left_anti")
            changed = changed.unionByName(kept).checkpoint()
        overwrite_partitions(changed, path, ["day"])
    return process


def refresh_report(spark: SparkSession, landed: Endpoint, root: str, limits: L.ComfortLimits = L.DEFAULT_LIMITS) -> DataFrame:
    """Take in what has landed since the last call with this ``root``; returns the whole report."""
    def run(stream: DataFrame, handler, name: str) -> None:
        stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", f"{root}/{name}-checkpoint") \
            .trigger(availableNow=True).start().awaitTermination()

    run(read_feed(spark, landed, MEASURE_LOG_SCHEMA).dropDuplicates(["seq"]), _sum_slices(root), "room_day_sums")
    sums = read_feed(spark, Endpoint("parquet", {"path": f"{root}/sums", "recursiveFileLookup": "true"}),
                     f"{SUMS}, sensors array<string>")
    changes = sums.groupBy(*ROOM_KEYS).transformWithState(RoomDays(limits), REPORT, "update", "none")
    run(changes, _replace_rows(f"{root}/report"), "room_days")
    return spark.read.schema(REPORT).parquet(f"{root}/report").select(*REPORT_COLUMNS)
