"""Streaming jobs fed in several micro-batches, stopped and restarted part-way."""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tests.compare import assert_same, duckdb_result, spark_result
from thermograph import session
from thermograph.operators import decode, messages, slices
from thermograph.operators.windows import ROOM_KEYS
from thermograph.plans import sql
from thermograph.sources import tables
from thermograph.streaming import analysis
from thermograph.streaming.windows import PANE_SCHEMA, WindowSpec, sliding_means


def _split_by(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order (file i before file i + 1)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        (ranked.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"part-{i:03d}")))
    return [os.path.join(folder, f"part-{i:03d}") for i in range(1, parts + 1)]


def _stage(spark, df, order_col, parts, root):
    """Stage the ordered parts as single files in one feed folder, returning their paths."""
    staged = os.path.join(root, "staged")
    outs = _split_by(spark, df, order_col, parts, staged)
    feed = os.path.join(root, "feed")
    os.makedirs(feed, exist_ok=True)
    files = []
    for i, part in enumerate(outs):
        name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        files.append((os.path.join(part, name), os.path.join(feed, f"{i:03d}.parquet")))
    return feed, files


def _publish(files, upto):
    for src, dst in files[:upto]:
        if not os.path.exists(dst):
            os.link(src, dst)


def test_window_means_across_batches_and_a_restart(spark, sf_mid):
    root = session.scratch_path(spark, "batches-windows")
    log = spark.read.parquet(f"{sf_mid}/measure_log.parquet")
    # Arrival order with equal ingest times kept in one file.
    feed, files = _stage(spark, log, "ingest_ts", 5, root)
    spec = WindowSpec("hourly_per_room", tuple(ROOM_KEYS), 10, 2)
    out_root = os.path.join(root, "out")
    for upto in (3, 4, 5):
        _publish(files, upto)
        analysis.run(spark, feed, out_root, None, [spec], feed_ended=upto == 5, max_files_per_trigger=1)
    got = analysis.output(spark, out_root, spec).drop("readings")
    assert got.groupBy("window_start", *ROOM_KEYS).count().where("count > 1").count() == 0
    assert_same(spark_result(got), duckdb_result(sf_mid, sql.STREAM_WINDOW_MEANS_SQL),
                ["window_start"] + ROOM_KEYS)


def test_sliding_windows_share_their_state(spark, tmp_path):
    """A sensor that reports every second for ten minutes opens 304 windows, but only a few stretches of them."""
    start = int(datetime(2026, 3, 3, 12, tzinfo=timezone.utc).timestamp())
    rows = [(k, "area/a/building/b/room/1/sensor/1/measure", f'{{"temperature":{k}}}',
             datetime.fromtimestamp(start + k, timezone.utc)) for k in range(600)]
    spark.createDataFrame(rows, tables.MEASURE_LOG_SCHEMA).write.parquet(f"{tmp_path}/feed")
    spec = WindowSpec("hourly_per_room", tuple(ROOM_KEYS), 10, 2)
    marker, marking = analysis.mark_arrivals(spark, f"{tmp_path}/feed", f"{tmp_path}/out", specs=[spec])
    analysis.await_outputs(spark, [marking])
    marker.close(spark)
    query, = analysis.start_outputs(spark, f"{tmp_path}/out", [spec])
    analysis.await_outputs(spark, [query])
    assert max(s["numRowsUpdated"] for p in query.recentProgress for s in p["stateOperators"]) <= 20
    got = {r.window_start - start: (r.readings, r.temperature) for r in analysis.output(spark, f"{tmp_path}/out", spec).collect()}
    inside = lambda w: [k for k in range(600) if w <= k < w + 10]
    assert got == {w: (len(inside(w)), sum(inside(w)) / len(inside(w))) for w in range(-8, 600, 2)}


def test_late_readings_count_in_the_windows_still_open(spark):
    """Windows of 5 s every 2 s (panes of 1 s): the late pane misses those that ended by second 104."""
    pane = lambda at, late, value: ("a", "b", "1", at, late, 1, 0.0, 0, value, 1, datetime.fromtimestamp(at, timezone.utc))
    panes = spark.createDataFrame([pane(101, None, 1.0), pane(101, 104, 3.0)], PANE_SCHEMA)
    got = {r.window_start: (r.readings, r.temperature, r.humidity)
           for r in sliding_means(panes, WindowSpec("odd", tuple(ROOM_KEYS), 5, 2)).collect()}
    assert got == {98: (1, 1.0, None), 100: (2, 2.0, None)}
