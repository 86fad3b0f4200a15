"""Streaming window means with an event-time watermark that is exact at every arrival.

The measure feed is read as a stream; copies of a broker record (same ``seq``,
landed twice) are removed by Spark's ``dropDuplicates``. Two stages follow:

1. ``ArrivalMarker`` decodes each micro-batch, puts rejects aside and stamps every
   reading with the watermark in force when it arrived: the greatest event time of
   earlier arrivals minus the delay. How the feed is cut into micro-batches
   doesn't matter.
2. The outputs drop the readings that a window's stamp shows to be late, then
   group the rest by Spark's own windowed aggregation in append mode. Open
   windows live in Spark's state store, and each window is written once, when
   Spark's watermark has passed its end. That watermark is never ahead of the stamps,
   because every batch of stamped readings appears at once.

``window_means`` keeps every window in the state by itself. Sliding windows share most of their
readings, so ``sliding_means`` keeps them by stretches of time instead: the marker sums each
batch into panes, the state gathers the panes of a stretch, and all windows that start in the
stretch are summed when the last of them has closed.

The pairs of readings and windows dropped as late (``late_pairs``) follow from the
stamps alone and need no state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions.time import epoch_floor
from thermograph.operators import decode, quality
from thermograph.operators.windows import SUM_COLUMNS, merge_sums, pane_length
from thermograph.sinks.tables import publish_batch, published
from thermograph.sources.tables import MEASURE_LOG_SCHEMA, stream_path

MARKED_SCHEMA = ("seq long, area string, building string, room string, sensor string, temperature float, "
                 "humidity float, event_ts timestamp, ingest_ts timestamp, watermark timestamp")
# Partial sums of a pane; ``late`` is the watermark at arrival where it was past the start of the pane.
PANE_SCHEMA = ("area string, building string, room string, pane long, late long, readings long, sum_humidity double, "
               "n_humidity long, sum_temperature double, n_temperature long, event_ts timestamp")
# Later than any reading: closes every window once a feed has ended for good.
END_OF_FEED = "9000-01-01"


@dataclass(frozen=True)
class WindowSpec:
    """One windowed output: its name, grouping keys, window size and slide in seconds."""
    name: str
    keys: tuple[str, ...]
    size: int
    slide: int

    @property
    def pane(self) -> int:
        """Seconds in a pane: it lies in a window as a whole or not at all."""
        return pane_length(self.size, self.slide)

    @property
    def stretch(self) -> int:
        """Seconds of window starts kept together; a window waits no longer than this for the others."""
        return self.slide if self.size <= self.slide else self.slide * max(1, min(5 * self.size, 600) // self.slide)


def measure_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The measure feed as a stream, with copies of a broker record dropped.

    ``pattern`` selects files, or folders of files, in ``folder`` (for example ``measure_log*.parquet``).
    Every ``seq`` ever read is kept in the query's state: files may land in any
    order, so a time limit would drop late records together with the copies.
    """
    reader = spark.readStream.schema(MEASURE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(folder, pattern) if pattern else folder).dropDuplicates(["seq"])


class ArrivalMarker:
    """First stage: decode the feed, quarantine rejects and stamp each reading with its watermark.

    Below ``root``, ``marked`` holds the stamped readings, ``rejects`` the records that
    are none, ``seen`` the greatest event time so far, and ``panes`` the readings summed for
    each of ``specs``, each one folder a micro-batch.
    """

    def __init__(self, root: str, delay_seconds: int = 3600, max_ahead_seconds: int = 3600,
                 specs: Sequence[WindowSpec] = ()):
        self.root = root.rstrip("/")
        self.specs = specs
        self.delay = delay_seconds
        self.max_ahead = max_ahead_seconds

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rejected = F.col("reason").isNotNull()
        records = decode.classify_records(batch).withColumns(  # a reading needs its text no more
            {c: F.when(rejected, F.col(c)) for c in ("key", "value")}).persist()
        publish_batch(records.where(rejected).select(*decode.REJECT_COLUMNS),
                      f"{self.root}/rejects", batch_id)
        before = published(spark, f"{self.root}/seen", batch_id - 1, "latest timestamp")
        seen = before.first()[0] if before else None
        readings = records.where(~rejected).select(*decode.READING_COLUMNS)
        marked = quality.arrival_watermarks(readings, self.delay, self.max_ahead, seen_before=seen)
        publish_batch(marked.select(*decode.READING_COLUMNS, "watermark"), f"{self.root}/marked", batch_id)
        written = published(spark, f"{self.root}/marked", batch_id, MARKED_SCHEMA)
        publish_batch(written.agg(F.greatest(F.max("event_ts"), F.lit(seen).cast("timestamp")).alias("latest")),
                      f"{self.root}/seen", batch_id)
        records.unpersist()
        self._sum_panes(written, batch_id)

    def _sum_panes(self, marked: DataFrame, batch_id: int) -> None:
        """Publish the panes of every output, each summed from the coarsest earlier ones that fit into them."""
        done: list[WindowSpec] = []
        for spec in sorted(self.specs, key=lambda s: (-len(s.keys), s.pane)):
            fitting = [d for d in done if set(spec.keys) <= set(d.keys) and spec.pane % d.pane == 0]
            source = published(marked.sparkSession, f"{self.root}/panes/{fitting[-1].name}", batch_id, PANE_SCHEMA) \
                if fitting else _single_panes(marked)
            publish_batch(_panes(source, spec), f"{self.root}/panes/{spec.name}", batch_id)
            done.append(spec)

    def close(self, spark: SparkSession) -> None:
        """End the feed for good: one last row, which no output shows, lets every open window close."""
        end = spark.range(1).select(F.lit(END_OF_FEED).cast("timestamp").alias("event_ts"))
        for folder, schema in [("marked", MARKED_SCHEMA), *((f"panes/{s.name}", PANE_SCHEMA) for s in self.specs)]:
            missing = [c.split() for c in schema.split(", ") if not c.startswith("event_ts ")]
            publish_batch(end.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in missing)),
                          f"{self.root}/{folder}", 1 << 40)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("recursiveFileLookup", "true").parquet(f"{self.root}/rejects")


def _single_panes(marked: DataFrame) -> DataFrame:
    """Every stamped reading as partial sums of its own."""
    value = lambda c: F.col(c).cast("double").alias(f"sum_{c}")
    count = lambda c: F.col(c).isNotNull().cast("long").alias(f"n_{c}")
    return marked.select("area", "building", "room", epoch_floor(F.col("event_ts"), 1).alias("pane"),
                         epoch_floor(F.col("watermark"), 1).alias("late"), F.lit(1).cast("long").alias("readings"),
                         value("humidity"), count("humidity"), value("temperature"), count("temperature"))


def _panes(sums: DataFrame, spec: WindowSpec) -> DataFrame:
    """Partial sums added up for the panes of a window output.

    Windows end where panes do, so what is late for them can be told from whole panes.
    """
    whole = lambda c: F.floor(F.col(c) / F.lit(spec.pane)).cast("long") * F.lit(spec.pane)
    placed = sums.withColumn("pane", whole("pane")).withColumn("late", whole("late")) \
        .withColumn("late", F.when(F.col("late") > F.col("pane"), F.col("late")))
    merged = merge_sums(placed, [*spec.keys, "pane", "late"]).withColumn("event_ts", F.timestamp_seconds("pane"))
    fields = [c.split() for c in PANE_SCHEMA.split(", ")]
    return merged.select(*(F.col(n) if n in merged.columns else F.lit(None).cast(kind).alias(n) for n, kind in fields))


def _published_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What an ``ArrivalMarker`` publishes in a folder, as a stream; every trigger reads whole batches."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def marked_stream(spark: SparkSession, marker_root: str) -> DataFrame:
    """The stamped readings of an ``ArrivalMarker`` as a stream."""
    return _published_stream(spark, f"{marker_root.rstrip('/')}/marked", MARKED_SCHEMA)


def pane_stream(spark: SparkSession, marker_root: str, spec: WindowSpec) -> DataFrame:
    """The panes that an ``ArrivalMarker`` sums for a window output, as a stream."""
    return _published_stream(spark, f"{marker_root.rstrip('/')}/panes/{spec.name}", PANE_SCHEMA)


def _in_windows(marked: DataFrame, spec: WindowSpec) -> DataFrame:
    """Each reading once for every window that holds it."""
    return marked.withColumn("window", F.window("event_ts", f"{spec.size} seconds", f"{spec.slide} seconds"))


def window_means(marked: DataFrame, spec: WindowSpec, delay_seconds: int = 3600) -> DataFrame:
    """Windowed means of stamped readings, each window once it is closed; works on streams and tables.

    Returns ``window_start, window_end`` (epoch seconds), the keys, ``readings``,
    ``humidity`` and ``temperature``.
    """
    timely = _in_windows(marked.withWatermark("event_ts", f"{delay_seconds} seconds"), spec) \
        .where("watermark IS NULL OR window.end > watermark")
    metric = lambda c: F.avg(F.col(c).cast("double")).alias(c)
    return (timely.groupBy("window", *spec.keys)
            .agg(F.count("seq").alias("readings"), metric("humidity"), metric("temperature"))
            .select(F.unix_seconds("window.start").alias("window_start"), F.unix_seconds("window.end").alias("window_end"),
                    *spec.keys, "readings", "humidity", "temperature"))


def sliding_means(panes: DataFrame, spec: WindowSpec, delay_seconds: int = 3600) -> DataFrame:
    """The rows of ``window_means``, from the panes of an ``ArrivalMarker``.

    Spark's window here is a stretch of window starts and reaches to the end of the last of them.
    """
    stretch = F.window("event_ts", f"{spec.stretch + spec.size - spec.slide} seconds", f"{spec.stretch} seconds")
    gathered = panes.withWatermark("event_ts", f"{delay_seconds} seconds").groupBy(stretch.alias("stretch"), *spec.keys) \
        .agg(F.collect_list(F.struct("pane", "late", *SUM_COLUMNS)).alias("panes")) \
        .select(F.unix_seconds("stretch.start").alias("first"), *spec.keys, "panes")
    starts, copies = spec.stretch // spec.slide, -(-spec.size // spec.slide)

    def windows(batches):
        for batch in batches:
            lists = batch.column("panes")
            row, fields = lists.value_parent_indices().to_numpy(), lists.flatten()
            pane, late, *sums = (fields.field(i).fill_null(np.iinfo(np.int64).min if i == 1 else 0).to_numpy()
                                 for i in range(2 + len(SUM_COLUMNS)))
            first = batch.column("first").to_numpy()
            totals = np.zeros((len(sums), len(first) * starts))
            for copy in range(copies):
                start = (pane - first[row]) // spec.slide - copy
                end = first[row] + start * spec.slide + spec.size
                inside = (start >= 0) & (start < starts) & (end >= pane + spec.pane) & (end > late)
                for total, c in zip(totals, sums):
                    total += np.bincount(row[inside] * starts + start[inside], c[inside], len(total))
            filled = np.flatnonzero(totals[0])
            readings, *metrics = totals[:, filled]
            begin = first[filled // starts] + filled % starts * spec.slide
            mean = lambda total, n: pa.array(total / np.maximum(n, 1), mask=n == 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(begin), pa.array(begin + spec.size), *(batch.column(k).take(pa.array(filled // starts)) for k in spec.keys),
                 pa.array(readings.astype(np.int64)), mean(*metrics[:2]), mean(*metrics[2:])],
                ["window_start", "window_end", *spec.keys, "readings", "humidity", "temperature"])

    keys = "".join(f"{key} string, " for key in spec.keys)
    return gathered.mapInArrow(windows, f"window_start long, window_end long, {keys}readings long, humidity double, "
                                        "temperature double")


def late_pairs(marked: DataFrame, spec: WindowSpec) -> DataFrame:
    """Every reading and window of which the reading came too late for the window."""
    return _in_windows(marked, spec).where("window.end <= watermark") \
        .select("seq", *spec.keys, F.unix_seconds("window.start").alias("window_start"))
