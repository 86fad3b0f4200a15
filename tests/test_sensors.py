"""Sensor histories against a row-by-row fold, and the as-of and quality jobs against DuckDB."""

from __future__ import annotations

from datetime import timedelta

from collections import defaultdict

import numpy as np

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result, spark_result
from thermograph.plans import enrich, quality, sql
from thermograph.plans import sensors as jobs
from thermograph.plans.readings import load_readings

KIND_ORDER = {"attach": 1, "on": 1, "off": 1, "disconnect": 2}


def _fold(events):
    """Reference fold: events are (key, t, kind, seq, command, room) tuples."""
    by_sensor = defaultdict(list)
    for e in events:
        by_sensor[e[0]].append(e)
    intervals, ignored = [], []
    for key, evs in by_sensor.items():
        evs.sort(key=lambda e: (e[1], e[2], e[3]))
        room, on = None, False
        for _, t, _, seq, cmd, arg in evs:
            before = (room, on)
            reason = None
            if cmd == "attach":
                if on:
                    reason = "attach_while_on"
                else:
                    room = arg
            elif cmd == "on":
                if room is None:
                    reason = "no_room"
                elif on:
                    reason = "already_on"
                else:
                    on = True
            else:
                if not on and cmd == "off":
                    reason = "already_off"
                on = False
            if reason:
                ignored.append((seq, key, reason))
            if (room, on) != before and room is not None:
                intervals.append((key, room, on, t))
    return intervals, ignored


def test_history_and_ignored_equal_a_fold(spark, sf_mid):
    events = jobs._events(spark, sf_mid)
    raw = [((r.area, r.building, r.sensor), r.t, r.kind, r.seq, r.command, r.room)
           for r in events.collect()]
    want_intervals, want_ignored = _fold(raw)
    got = jobs.sensor_history(spark, sf_mid).collect()
    assert sorted(((r.area, r.building, r.sensor), r.room, r.is_on, r.valid_from) for r in got) == \
        sorted(want_intervals)
    got_ignored = jobs.ignored_commands(spark, sf_mid).collect()
    assert sorted((r.seq, (r.area, r.building, r.sensor), r.reason) for r in got_ignored) == \
        sorted(want_ignored)


def test_active_and_stray_partition_readings(spark, sf_mid):
    readings = load_readings(spark, sf_mid)
    active = jobs.active_readings(spark, sf_mid)
    stray = jobs.stray_readings(spark, sf_mid)
    n = readings.count()
    assert active.count() + stray.count() == n
    assert active.select("seq").union(stray.select("seq")).distinct().count() == n


def test_active_readings_equal_interval_lookup(spark, sf_mid):
    hist = defaultdict(list)
    for r in jobs.sensor_history(spark, sf_mid).collect():
        hist[(r.area, r.building, r.sensor)].append(r)
    want = set()
    for r in load_readings(spark, sf_mid).collect():
        for iv in hist.get((r.area, r.building, r.sensor), []):
            if iv.valid_from <= r.event_ts and (iv.valid_to is None or r.event_ts < iv.valid_to) \
                    and iv.is_on and iv.room == r.room:
                want.add(r.seq)
    got = {r.seq for r in jobs.active_readings(spark, sf_mid).select("seq").collect()}
    assert got == want


SQL_CASES = [
    (enrich.weather_asof, sql.WEATHER_ASOF_SQL, ["seq"]),
    (enrich.hvac_asof, sql.HVAC_ASOF_SQL, ["seq"]),
    (quality.building_daily_summary, sql.BUILDING_DAILY_SUMMARY_SQL, ["area", "building", "day"]),
    (quality.event_time_outliers, sql.EVENT_TIME_OUTLIERS_SQL, ["seq"]),
    (quality.late_rows, sql.LATE_ROWS_SQL, ["seq"]),
    (quality.redelivery_candidates, sql.REDELIVERY_CANDIDATES_SQL, ["seq"]),
    (quality.stuck_sensors, sql.STUCK_SENSORS_SQL, ["area", "building", "sensor", "run_start"]),
    (jobs.sensor_disconnects, sql.SENSOR_DISCONNECTS_SQL, ["area", "building", "client_id", "disconnected_at"]),
]


@pytest.mark.parametrize("job,statement,keys", SQL_CASES, ids=lambda x: getattr(x, "__name__", None))
def test_matches_sql(spark, sf_mid, job, statement, keys):
    assert_same(spark_result(job(spark, sf_mid)), duckdb_result(sf_mid, statement), keys)


MORE_SQL = [
    (enrich.expected_readings, sql.EXPECTED_READINGS_SQL, ["seq"]),
    (enrich.residual_summary, sql.RESIDUAL_SUMMARY_SQL, ["area", "building", "sensor"]),
    (enrich.indoor_outdoor_delta, sql.INDOOR_OUTDOOR_DELTA_SQL, ["area", "building", "hour_start"]),
    (enrich.hvac_response, sql.HVAC_RESPONSE_SQL, ["area", "building", "room", "heating", "cooling", "ventilation"]),
    (jobs.sensor_commands_fanout, sql.SENSOR_COMMANDS_FANOUT_SQL, ["seq", "sensor"]),
]


@pytest.mark.parametrize("job,statement,keys", MORE_SQL, ids=lambda x: getattr(x, "__name__", None))
def test_more_match_sql(spark, sf_mid, job, statement, keys):
    assert_same(spark_result(job(spark, sf_mid)), duckdb_result(sf_mid, statement), keys)


def test_decode_zero_default_matches_sql(spark, sf_mid):
    from thermograph.plans import readings
    assert_same(spark_result(readings.decode_zero_default(spark, sf_mid)),
                duckdb_result(sf_mid, sql.DECODE_ZERO_DEFAULT_SQL), ["seq"])


def _history_rows(spark, sf):
    return [r.asDict() for r in jobs.sensor_history(spark, sf).collect()]


def test_moves_uptime_and_hourly_counts_by_brute_force(spark, sf_mid):
    import datetime as dt
    import pandas as pd
    hist = pd.DataFrame(_history_rows(spark, sf_mid)).sort_values(["area", "building", "sensor", "valid_from"])
    # Room moves: consecutive intervals of a sensor whose room changes.
    want_moves = set()
    for key, g in hist.groupby(["area", "building", "sensor"]):
        prev = None
        for _, r in g.iterrows():
            if prev is None or r.room != prev:
                want_moves.add((*key, r.valid_from, prev, r.room))
            prev = r.room
    got_moves = {(r.area, r.building, r.sensor, pd.Timestamp(r.moved_at), r.from_room, r.to_room)
                 for r in jobs.sensor_room_moves(spark, sf_mid).collect()}
    assert got_moves == {(a, b, s, pd.Timestamp(t), f, to) for a, b, s, t, f, to in want_moves}
    # Hourly switched-on sensors per room.
    end = spark.read.parquet(f"{sf_mid}/building_log.parquet").agg(F.max("ingest_ts")).first()[0]
    on = hist[hist.is_on].copy()
    on["until"] = on.valid_to.fillna(pd.Timestamp(end))
    per_hour = defaultdict(lambda: [set(), 0.0])
    per_day = defaultdict(float)
    for _, r in on.iterrows():
        t = r.valid_from
        while t < r.until:
            hour = t.floor("h")
            nxt = min(r.until, hour + dt.timedelta(hours=1))
            cell = per_hour[(r.area, r.building, r.room, hour)]
            cell[0].add(r.sensor)
            cell[1] += (nxt - t).total_seconds()
            per_day[(r.area, r.building, r.sensor, t.date())] += (nxt - t).total_seconds()
            t = nxt
    got = {(r.area, r.building, r.room, pd.Timestamp(r.hour_start)): (r.sensors, r.on_seconds)
           for r in jobs.active_sensors_per_room(spark, sf_mid).collect()}
    want = {k: (len(v[0]), v[1]) for k, v in per_hour.items() if v[1] > 0}
    assert set(got) == set(want)
    for k, (n, secs) in want.items():
        assert got[k][0] == n and abs(got[k][1] - secs) < 1e-6
    uptime = {(r.area, r.building, r.sensor, r.day): r for r in jobs.sensor_uptime(spark, sf_mid).collect()}
    for k, secs in per_day.items():
        if secs > 0:
            assert abs(uptime[k].on_seconds - secs) < 1e-6


def test_silences_by_brute_force(spark, sf_mid):
    import pandas as pd
    hist = pd.DataFrame(_history_rows(spark, sf_mid))
    end = pd.Timestamp(spark.read.parquet(f"{sf_mid}/building_log.parquet").agg(F.max("ingest_ts")).first()[0])
    active = jobs.active_readings(spark, sf_mid).select("area", "building", "sensor", "event_ts").toPandas()
    want = set()
    for _, iv in hist[hist.is_on].iterrows():
        until = iv.valid_to if not pd.isna(iv.valid_to) else end
        pts = active[(active.area == iv.area) & (active.building == iv.building) & (active.sensor == iv.sensor)
                     & (active.event_ts >= iv.valid_from) & (active.event_ts < until)].event_ts.tolist()
        pts = sorted([iv.valid_from, *pts, until])
        for a, b in zip(pts, pts[1:]):
            if (b - a).total_seconds() > 60:
                want.add((iv.area, iv.building, iv.sensor, pd.Timestamp(a), pd.Timestamp(b)))
    got = {(r.area, r.building, r.sensor, pd.Timestamp(r.gap_start), pd.Timestamp(r.gap_end))
           for r in jobs.silent_sensors(spark, sf_mid).collect()}
    assert got == want


def test_anchored_settings_follow_the_same_rule(spark, sf_mid):
    from thermograph.plans import control
    anchored = control.room_slices_anchored(spark, sf_mid).orderBy("slice_start").collect()
    state, want = {}, {}
    for r in anchored:
        key = (r.area, r.building, r.room)
        h, c, v = state.get(key, (0, 0, 0))
        if r.temperature is not None:
            h = min(int(np.floor(max(19 - r.temperature, 0))), 2147483647)
            c = min(int(np.floor(max(r.temperature - 25, 0))), 2147483647)
        if r.humidity is not None:
            v = min(int(np.floor(max(r.humidity - 50, 0))), 2147483647)
        state[key] = (h, c, v)
        want[(*key, r.slice_start)] = (h, c, v)
    got = {(r.area, r.building, r.room, r.slice_start): (r.heating, r.cooling, r.ventilation)
           for r in control.hvac_settings_anchored(spark, sf_mid).collect()}
    assert got == want
