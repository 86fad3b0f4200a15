"""Decoding and windowed means against independent DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result, spark_result
from thermograph.operators import decode, windows
from thermograph.plans import readings as jobs
from thermograph.plans import sql
from thermograph.sources import tables


def test_decode_matches_sql(spark, sf_mid):
    got = spark_result(jobs.decode_measures(spark, sf_mid))
    want = duckdb_result(sf_mid, sql.DECODED_READINGS_SQL)
    assert_same(got, want, ["seq"])


def test_rejects_match_sql(spark, sf_mid):
    got = spark_result(jobs.measure_rejects(spark, sf_mid))
    want = duckdb_result(sf_mid, sql.MEASURE_REJECTS_SQL)
    assert_same(got, want, ["seq"])


def test_readings_and_rejects_partition_distinct_seqs(spark, odd_dir):
    good = jobs.decode_measures(spark, odd_dir).select("seq")
    bad = jobs.measure_rejects(spark, odd_dir).select("seq")
    distinct = spark.read.parquet(f"{odd_dir}/measure_log.parquet").select("seq").distinct()
    assert good.count() + bad.count() == distinct.count()
    assert good.intersect(bad).count() == 0


def test_topic_locations_match_sql(spark, sf_mid):
    got = spark_result(jobs.parse_topic_location(spark, sf_mid))
    want = duckdb_result(sf_mid, sql.TOPIC_LOCATIONS_SQL)
    assert_same(got, want, ["key"])


def test_each_record_is_parsed_once(spark, sf_small):
    readings = decode.readings(tables.measure_log(spark, sf_small))
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1
    assert plan.count("split(key") == 1


CASES = [
    # (payload, temperature, humidity, timestamp or None, is a reading)
    ('{"temperature":21.5,"humidity":40,"timestamp":100}', 21.5, 40.0, 100, True),
    ('{"humidity":50.0,"temperature":22.0}', 22.0, 50.0, None, True),
    ('{"humidity":40,"timestamp":100}', None, 40.0, 100, True),
    ('{"temperature":"21.5","humidity":40,"timestamp":100}', None, 40.0, 100, True),
    ('{"temperature":21.5,"humidity":40,"timestamp":100.5}', 21.5, 40.0, None, True),
    ('{"temperature":"NaN","timestamp":100}', None, None, 100, True),
    ('{"temperature":1e300}', None, None, None, True),
    ('{}', None, None, None, True),
    (' \n{ "humidity": 1.25,\n "temperature": 2 }\n ', 2.0, 1.25, None, True),
    ('oops', None, None, None, False),
    ('', None, None, None, False),
    ('\x00\x00\x00\x00\x07{"temperature":1}', None, None, None, False),
    ('{"temperature":1', None, None, None, False),
    ('{"temperature":1} trailing', None, None, None, False),
    ('{"temperature":1}}', None, None, None, False),
    ('[{"temperature":1}]', None, None, None, False),
    ("{'temperature':1}", None, None, None, False),
    ('{"temperature":NaN}', None, None, None, False),
]


@pytest.mark.parametrize("payload,temp,hum,stamp,ok", CASES)
def test_payload_rules(spark, payload, temp, hum, stamp, ok):
    rows = [(1, "area/a/building/b/room/1/sensor/2/measure", payload, "2026-03-02 00:00:00")]
    msgs = spark.createDataFrame(rows, "seq long, key string, value string, ingest_ts string") \
        .withColumn("ingest_ts", F.to_timestamp("ingest_ts"))
    out = decode.classify_records(msgs).collect()[0]
    assert (out.reason is None) == ok
    if ok:
        assert out.temperature == temp
        assert out.humidity == hum
        assert out.device_time == (stamp is not None)
        if stamp is not None:
            assert int(out.event_ts.timestamp()) == stamp


KEYS = [
    ("area/a/building/b/room/1/sensor/2/measure", True),
    ("area/ø ster/building/B 1/room/1/sensor/2/measure", True),
    (None, False),
    ("weather", False),
    ("AREA/a/building/b/room/1/sensor/2/measure", False),
    ("area/a/x/building/b/room/1/sensor/2/measure", False),
    ("area/a/building/b//room/1/sensor/2/measure", False),
    ("area/a/building/b/room/1/sensor/2/measure/", False),
    ("room/1/sensor/2/measure", False),
    ("area//building/b/room/1/sensor/2/measure", False),
]


@pytest.mark.parametrize("key,ok", KEYS)
def test_key_rules(spark, key, ok):
    msgs = spark.createDataFrame([(1, key, '{"temperature":1}')], "seq long, key string, value string") \
        .withColumn("ingest_ts", F.current_timestamp())
    out = decode.classify_records(msgs).collect()[0]
    assert (out.reason is None) == ok
    if not ok:
        assert out.reason == "bad_key"


def test_copies_count_once_and_redeliveries_stay(spark):
    rows = [(1, "area/a/building/b/room/1/sensor/2/measure", '{"temperature":10}'),
            (1, "area/a/building/b/room/1/sensor/2/measure", '{"temperature":10}'),
            (2, "area/a/building/b/room/1/sensor/2/measure", '{"temperature":10}'),
            (3, "area/a/building/b/room/1/sensor/2/measure", '{"temperature":40}')]
    msgs = spark.createDataFrame(rows, "seq long, key string, value string") \
        .withColumn("ingest_ts", F.to_timestamp(F.lit("2026-03-02 00:00:01")))
    r = decode.readings(msgs)
    assert r.count() == 3
    m = windows.window_means(r, windows.ROOM_KEYS, 10, 2).collect()
    assert {row.temperature for row in m} == {20.0}


def test_encode_round_trip(spark, sf_mid):
    readings = jobs.decode_measures(spark, sf_mid)
    encoded = jobs.encode_measures(spark, sf_mid).withColumn("ingest_ts", F.current_timestamp())
    back = decode.readings(encoded)
    kept = readings.where(F.col("temperature").isNotNull() | F.col("humidity").isNotNull())
    cols = ["seq", "area", "building", "room", "sensor", "temperature", "humidity"]
    a = kept.select(*cols, F.floor(F.unix_micros("event_ts") / 1_000_000).alias("s"))
    b = back.select(*cols, F.floor(F.unix_micros("event_ts") / 1_000_000).alias("s"))
    from collections import Counter
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


WINDOW_SQL = [
    (jobs.hourly_per_room, sql.HOURLY_PER_ROOM_SQL, ["window_start", "area", "building", "room"]),
    (jobs.daily_per_room, sql.DAILY_PER_ROOM_SQL, ["window_start", "area", "building", "room"]),
    (jobs.weekly_per_room, sql.WEEKLY_PER_ROOM_SQL, ["window_start", "area", "building", "room"]),
    (jobs.hourly_per_building, sql.HOURLY_PER_BUILDING_SQL, ["window_start", "area", "building"]),
    (jobs.daily_per_building, sql.DAILY_PER_BUILDING_SQL, ["window_start", "area", "building"]),
    (jobs.weekly_per_building, sql.WEEKLY_PER_BUILDING_SQL, ["window_start", "area", "building"]),
    (jobs.hourly_per_area, sql.HOURLY_PER_AREA_SQL, ["window_start", "area"]),
    (jobs.daily_per_area, sql.DAILY_PER_AREA_SQL, ["window_start", "area"]),
    (jobs.weekly_per_area, sql.WEEKLY_PER_AREA_SQL, ["window_start", "area"]),
    (jobs.daily_from_panes, sql.DAILY_FROM_PANES_SQL, ["window_start"]),
    (jobs.weekly_from_panes, sql.WEEKLY_FROM_PANES_SQL, ["window_start"]),
    (jobs.calendar_windows, sql.CALENDAR_WINDOWS_SQL, ["horizon", "window_start", "area", "building", "room"]),
]


@pytest.mark.parametrize("job,statement,keys", WINDOW_SQL, ids=lambda x: getattr(x, "__name__", None))
def test_windows_match_sql(spark, sf_mid, job, statement, keys):
    got = spark_result(job(spark, sf_mid))
    want = duckdb_result(sf_mid, statement)
    assert_same(got, want, keys)


def test_all_levels_equals_the_nine_queries(spark, sf_small):
    combined = jobs.all_levels(spark, sf_small)
    for level, keys in windows.LEVEL_KEYS.items():
        for horizon, (size, slide) in windows.HORIZONS.items():
            single = windows.window_means(jobs.load_readings(spark, sf_small), keys, size, slide)
            part = combined.where((F.col("level") == level) & (F.col("horizon") == horizon)) \
                .select(*single.columns)
            assert_same(spark_result(part), spark_result(single), ["window_start"] + keys)


def test_all_levels_across_stretches_of_time(spark):
    # Made-up readings: around midnight, before 1970, in rooms and buildings of equal names, and without a metric.
    rows = [(i, area, building, room, "1", None if i % 3 else 20.0 + i, 50.0 + i, seconds)
            for i, (area, building, room, seconds) in enumerate(
                (a, b, r, s) for a in ("x", "y") for b in ("1", "2") for r in ("1", "2")
                for s in (-3601, -1, 0, 3599, 3600, 4199, 4200, 86399, 86400, 86401))]
    readings = spark.createDataFrame(rows, "seq long, area string, building string, room string, sensor string, "
                                           "temperature float, humidity float, at long") \
        .withColumn("event_ts", F.timestamp_seconds("at"))
    combined = windows.all_levels(readings)
    for level, keys in windows.LEVEL_KEYS.items():
        for horizon, (size, slide) in windows.HORIZONS.items():
            part = combined.where((F.col("level") == level) & (F.col("horizon") == horizon))
            want = windows.window_means(readings, keys, size, slide, with_count=True)
            assert_same(spark_result(part.select(*want.columns)), spark_result(want), ["window_start", *keys])


def test_all_levels_shuffles_panes_not_windows(spark, sf_small):
    plan = jobs.all_levels(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "window_start" in line]


def test_weighting_is_per_reading_not_per_room(spark):
    # Room 1 reads 10 at t=100 and 20 at t=101; room 2 reads 60 at t=111.
    rows = [(1, "1", 10.0, 100), (2, "1", 20.0, 101), (3, "2", 60.0, 111)]
    df = spark.createDataFrame(rows, "seq long, room string, temperature double, t long") \
        .select("seq", F.lit("a").alias("area"), F.lit("b").alias("building"), "room",
                F.col("temperature").cast("float").alias("temperature"),
                F.lit(None).cast("float").alias("humidity"),
                F.timestamp_seconds("t").alias("event_ts"))
    out = {r.window_start: r.temperature
           for r in windows.window_means(df, windows.BUILDING_KEYS, 60, 10).collect()}
    assert out[50] == 15.0
    assert all(out[s] == 30.0 for s in (60, 70, 80, 90, 100))
    assert out[110] == 60.0
