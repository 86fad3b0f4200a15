"""Room slices and HVAC levels: hand-worked cases, brute force and DuckDB statements."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result, spark_result
from thermograph.operators import hvac, slices
from thermograph.plans import control as jobs
from thermograph.plans import sql
from thermograph.plans.readings import load_readings

ROOM = ["slice_start", "area", "building", "room"]


def _readings(spark, rows):
    """rows: (seconds, temperature, humidity[, room]) of sensor 's' in building a/b."""
    def num(x):
        return None if x is None else float(x)
    data = [(i, r[3] if len(r) > 3 else "1", num(r[1]), num(r[2]), float(r[0])) for i, r in enumerate(rows)]
    return (spark.createDataFrame(data, "seq long, room string, temperature double, humidity double, t double")
            .select("seq", F.lit("a").alias("area"), F.lit("b").alias("building"), "room",
                    F.lit("s").alias("sensor"),
                    F.col("temperature").cast("float").alias("temperature"),
                    F.col("humidity").cast("float").alias("humidity"),
                    F.timestamp_micros((F.col("t") * 1_000_000).cast("long")).alias("event_ts")))


def _groups(df, start_col="slice_start"):
    return sorted((int(r[start_col].timestamp()), r.readings) for r in df.collect())


def test_slice_boundaries(spark):
    r = _readings(spark, [(t, 20.0, 40.0) for t in (3, 6, 7, 9, 13, 14, 30)])
    assert _groups(slices.room_slices(r)) == [(0, 1), (5, 3), (10, 2), (30, 1)]
    for chunk in (5, 10, 3600):
        assert _groups(slices.room_slices_anchored(r, chunk_seconds=chunk)) == \
            [(3, 3), (9, 2), (14, 1), (30, 1)], chunk


def test_controller_golden_case(spark):
    rows = [(0, 16, 40), (1, 17, None), (5, None, 57.75), (10, 27.5, None), (15, 18.5, 50),
            (20, None, None), (25, 19, 51), (30, 26, 50.5), (35, None, None)]
    s = slices.room_slices(_readings(spark, rows))
    got = [(int(r.slice_start.timestamp()), r.heating, r.cooling, r.ventilation)
           for r in hvac.settings(s).orderBy("slice_start").collect()]
    assert got == [(0, 2, 0, 0), (5, 2, 0, 7), (10, 0, 2, 7), (15, 0, 0, 0), (20, 0, 0, 0),
                   (25, 0, 0, 1), (30, 0, 1, 0), (35, 0, 1, 0)]


def test_holding_crosses_chunks(spark):
    rows = [(0, 16, 40), (5, None, None), (20000, None, None), (40000, 30, None), (90000, None, 55)]
    s = slices.room_slices(_readings(spark, rows))
    got = [(r.heating, r.cooling, r.ventilation)
           for r in hvac.settings(s, chunk_seconds=3600).orderBy("slice_start").collect()]
    assert got == [(3, 0, 0), (3, 0, 0), (3, 0, 0), (0, 5, 0), (0, 5, 5)]


def _brute_force_anchored(rows):
    by_room = defaultdict(list)
    for r in rows:
        by_room[(r.area, r.building, r.room)].append(r.event_ts)
    out = set()
    for key, times in by_room.items():
        times.sort()
        start = None
        for t in times:
            if start is None or (t - start).total_seconds() >= 5:
                start = t
                out.add((key, start))
    return out


@pytest.mark.parametrize("chunk", [60, 3600])
def test_anchored_equals_sequential_fold(spark, sf_mid, chunk):
    readings = load_readings(spark, sf_mid)
    want = _brute_force_anchored(readings.select("area", "building", "room", "event_ts").collect())
    got_df = slices.room_slices_anchored(readings, chunk_seconds=chunk)
    got = {((r.area, r.building, r.room), r.slice_start) for r in got_df.collect()}
    assert got == want
    assert got_df.agg(F.sum("readings")).collect()[0][0] == readings.count()


SQL_CASES = [
    (jobs.room_slices, sql.ROOM_SLICES_SQL, ROOM),
    (jobs.hvac_settings, sql.HVAC_SETTINGS_SQL, ROOM),
    (jobs.hvac_messages, sql.HVAC_MESSAGES_SQL, ["area", "building", "topic", "publish_ts"]),
    (jobs.comfort_compliance, sql.COMFORT_COMPLIANCE_SQL, ["area", "building", "room", "day"]),
    (jobs.hvac_level_seconds, sql.HVAC_LEVEL_SECONDS_SQL, ["area", "building", "room", "day"]),
]


@pytest.mark.parametrize("job,statement,keys", SQL_CASES, ids=lambda x: getattr(x, "__name__", None))
def test_matches_sql(spark, sf_mid, job, statement, keys):
    assert_same(spark_result(job(spark, sf_mid)), duckdb_result(sf_mid, statement), keys)


def test_heating_and_cooling_never_both_positive(spark, sf_mid):
    s = jobs.hvac_settings(spark, sf_mid)
    assert s.where((F.col("heating") > 0) & (F.col("cooling") > 0)).count() == 0
