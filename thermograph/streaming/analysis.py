"""The streaming window analysis: six append-only window outputs over the measure feed.

Three horizons (10 s every 2 s, 60 s every 10 s, 600 s every 60 s) per room and
per building, with a one-hour event-time watermark. A marking query decodes
the feed once, stamps each reading with its arrival watermark and sums the
readings into panes; each output is then its own streaming query over its panes, with its own
checkpoint, so outputs can be restarted separately; when one fails, all are
stopped.

Run on a cluster with::

    python -m thermograph.streaming.analysis <master> <feed_folder> <output_root>
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermograph import session
from thermograph.operators.windows import BUILDING_KEYS, HORIZONS, ROOM_KEYS
from thermograph.streaming.feeds import Endpoint, append_to
from thermograph.streaming.windows import ArrivalMarker, WindowSpec, measure_stream, pane_stream, sliding_means

LEVELS = {"room": tuple(ROOM_KEYS), "building": tuple(BUILDING_KEYS)}
ANALYSIS_COLUMNS = ["level", "horizon", "window_start", "window_end", "area", "building", "room",
                    "humidity", "temperature"]


def analysis_specs() -> list[tuple[str, str, WindowSpec]]:
    """(level, horizon, spec) of the six outputs."""
    out = []
    for level, keys in LEVELS.items():
        for horizon, (size, slide) in HORIZONS.items():
            out.append((level, horizon, WindowSpec(f"{horizon}_per_{level}", keys, size, slide)))
    return out


def mark_arrivals(spark: SparkSession, feed_folder: str, output_root: str, pattern: str | None = None,
                  delay_seconds: int = 3600, max_ahead_seconds: int = 3600, until_done: bool = True,
                  max_files_per_trigger: int | None = None,
                  specs: Sequence[WindowSpec] = ()) -> tuple[ArrivalMarker, StreamingQuery]:
    """Start the first stage, which decodes the feed once for all outputs and sums it for those in ``specs``."""
    session.prepare(spark)
    marker = ArrivalMarker(f"{output_root.rstrip('/')}/marking", delay_seconds, max_ahead_seconds, specs)
    writer = (measure_stream(spark, feed_folder, pattern, max_files_per_trigger).writeStream
              .queryName("windows_marking").foreachBatch(marker.process)
              .option("checkpointLocation", f"{marker.root}/checkpoint"))
    return marker, (writer.trigger(availableNow=True) if until_done else writer).start()


def start_outputs(spark: SparkSession, output_root: str, specs: list[WindowSpec], delay_seconds: int = 3600,
                  until_done: bool = True) -> list[StreamingQuery]:
    """Start one query per output over its panes, each with its own checkpoint and table."""
    root = output_root.rstrip("/")
    return [append_to(sliding_means(pane_stream(spark, f"{root}/marking", spec), spec, delay_seconds),
                      Endpoint("parquet", {"path": f"{root}/{spec.name}/out"}), f"{root}/{spec.name}/checkpoint",
                      f"windows_{spec.name}", until_done) for spec in specs]


def await_outputs(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for the queries; when any one fails, stop them all and raise its error."""
    try:
        while any(q.isActive for q in queries):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
            failed = [q for q in queries if not q.isActive and q.exception() is not None]
            if failed:
                raise failed[0].exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run(spark: SparkSession, feed_folder: str, output_root: str, pattern: str | None = None,
        specs: list[WindowSpec] | None = None, delay_seconds: int = 3600, feed_ended: bool = True,
        max_files_per_trigger: int | None = None) -> None:
    """Bring all outputs up to date with the feed.

    Unless ``feed_ended``, windows that later readings may still reach stay open;
    called again, the run goes on where it stopped.
    """
    specs = specs or [s for _, _, s in analysis_specs()]
    marker, marking = mark_arrivals(spark, feed_folder, output_root, pattern, delay_seconds,
                                    max_files_per_trigger=max_files_per_trigger, specs=specs)
    await_outputs(spark, [marking])
    if feed_ended:
        marker.close(spark)
    await_outputs(spark, start_outputs(spark, output_root, specs, delay_seconds))


def output(spark: SparkSession, output_root: str, spec: WindowSpec) -> DataFrame:
    """Everything written for one output."""
    keys = "".join(f"{key} string, " for key in spec.keys)
    return spark.read.schema(f"window_start long, window_end long, {keys}readings long, humidity double, temperature double") \
        .parquet(f"{output_root.rstrip('/')}/{spec.name}/out")


def collect_outputs(spark: SparkSession, output_root: str) -> DataFrame:
    """The union of the six outputs, tagged by level and horizon."""
    parts = []
    for level, horizon, spec in analysis_specs():
        room = F.col("room") if "room" in spec.keys else F.lit(None).cast("string")
        parts.append(output(spark, output_root, spec).select(
            F.lit(level).alias("level"), F.lit(horizon).alias("horizon"), "window_start", "window_end", "area",
            "building", room.alias("room"), "humidity", "temperature"))
    return reduce(DataFrame.unionByName, parts)


def main(argv: list[str]) -> None:
    if len(argv) < 3:
        raise SystemExit("usage: analysis <master> <feed_folder> <output_root>")
    master, feed, out = argv[0], argv[1], argv[2]
    spark = session.build_session(master, "window-analysis")
    specs = [s for _, _, s in analysis_specs()]
    _, marking = mark_arrivals(spark, feed, out, until_done=False, specs=specs)
    marking.processAllAvailable()  # so that the outputs find a table to read
    await_outputs(spark, [marking, *start_outputs(spark, out, specs, until_done=False)])


if __name__ == "__main__":
    main(sys.argv[1:])
