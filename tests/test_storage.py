"""Table writers: idempotent landing, per-date replacement, backfills and the sensor-state merge."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.compare import assert_same, spark_result
from thermograph import session
from thermograph.operators import decode, messages, windows
from thermograph.plans import storage
from thermograph.sources import tables


def test_landing_is_idempotent_and_keeps_every_record(spark, odd_dir):
    landed = storage.land_measure_log(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/measure_log.parquet")
    assert landed.count() == raw.select("seq").distinct().count()
    assert landed.groupBy("seq").count().where("count > 1").count() == 0


def test_landing_overlapping_batches(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/measure_log.parquet")
    root = session.scratch_path(spark, "land-test")
    first, second = f"{root}/in/a", f"{root}/in/b"
    raw.where(F.col("seq") % 3 != 0).write.parquet(first)
    raw.where(F.col("seq") % 2 == 0).write.parquet(second)
    storage.land_files(spark, first, f"{root}/table")
    storage.land_files(spark, second, f"{root}/table")
    storage.land_files(spark, first, f"{root}/table")
    got = spark.read.parquet(f"{root}/table")
    want = raw.where((F.col("seq") % 3 != 0) | (F.col("seq") % 2 == 0)).select("seq").distinct()
    assert got.count() == want.count()
    assert got.select("seq").subtract(want).count() == 0


def test_rewriting_dates_leaves_others(spark, sf_small):
    log = tables.measure_log(spark, sf_small)
    readings, rejects = decode.readings(log), decode.rejects(log)
    root = session.scratch_path(spark, "by-date-test")
    storage.write_readings_by_date(readings, rejects, f"{root}/r", f"{root}/x")
    before = spark.read.parquet(f"{root}/r").groupBy("event_date").count().collect()
    day = sorted(r.event_date for r in before)[1]
    subset = readings.where(F.to_date("event_ts") == F.lit(day)).where(F.col("seq") % 2 == 0)
    storage.write_readings_by_date(subset, rejects.limit(0), f"{root}/r", f"{root}/x")
    after = {r.event_date: r["count"] for r in spark.read.parquet(f"{root}/r").groupBy("event_date").count().collect()}
    for r in before:
        if r.event_date == day:
            assert after[day] == subset.count()
        else:
            assert after[r.event_date] == r["count"]


def test_backfill_equals_direct_windows_and_reruns_by_day(spark, sf_small):
    readings = decode.readings(tables.measure_log(spark, sf_small))
    root = session.scratch_path(spark, "backfill-test")
    out = storage.backfill_windows(readings, date(2026, 3, 3), date(2026, 3, 3), root)
    direct = windows.window_means(readings, windows.ROOM_KEYS, 10, 2).where(
        F.to_date(F.timestamp_seconds("window_start")) == F.lit(date(2026, 3, 3)))
    got = out.where((F.col("level") == "room") & (F.col("horizon") == "hourly")).select(*direct.columns)
    assert_same(spark_result(got), spark_result(direct), ["window_start", "area", "building", "room"])
    storage.backfill_windows(readings, date(2026, 3, 4), date(2026, 3, 4), root)
    days = {r.window_day for r in spark.read.parquet(f"{root}/hourly_per_room").select("window_day").distinct().collect()}
    assert days == {date(2026, 3, 3), date(2026, 3, 4)}


def test_backfill_reads_past_midnight_and_clears_a_day(spark):
    at = lambda text: datetime.fromisoformat(text)
    rows = [(at("2026-03-03T23:59:58"), 20.0), (at("2026-03-04T00:00:01"), 30.0)]
    readings = spark.createDataFrame([("a", "b", "r", t, v, v) for t, v in rows],
                                     "area string, building string, room string, event_ts timestamp, "
                                     "temperature float, humidity float")
    root, day = session.scratch_path(spark, "midnight-test"), date(2026, 3, 3)
    out = storage.backfill_windows(readings, day, day, root)
    for level, horizon in storage.BACKFILL_OUTPUTS:
        size, slide = windows.HORIZONS[horizon]
        direct = windows.window_means(readings, windows.LEVEL_KEYS[level], size, slide).where(
            F.to_date(F.timestamp_seconds("window_start")) == F.lit(day))
        got = out.where((F.col("level") == level) & (F.col("horizon") == horizon)).select(*direct.columns)
        assert_same(spark_result(got), spark_result(direct), ["window_start"])
    assert storage.backfill_windows(readings.limit(0), day, day, root).count() == 0


def test_backfill_reaches_the_last_day_there_is(spark):
    rows = [("a", "b", "r", datetime(*at), 20.0, 40.0) for at in ((1970, 1, 1), (2026, 3, 3, 12), (9999, 12, 31, 12))]
    readings = spark.createDataFrame(rows, "area string, building string, room string, event_ts timestamp, "
                                           "temperature float, humidity float")
    root = session.scratch_path(spark, "last-day-test")
    out = storage.backfill_windows(readings, date(1970, 1, 1), date(9999, 12, 31), root)
    assert out.where("level = 'room' AND horizon = 'hourly'").count() == 1 + 5 + 5


def test_backfill_decodes_the_log_once(spark, sf_small, monkeypatch):
    given = []
    monkeypatch.setattr(storage, "backfill_windows", lambda readings, *_: given.append(readings))
    storage.backfill_window_tables(spark, sf_small)
    assert "from_json" not in given[0]._jdf.queryExecution().optimizedPlan().toString()
