"""Learned views and remaining summaries: brute-force checks on small data."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_result
from thermograph.operators import anomaly, forecast
from thermograph.plans import enrich, models, quality
from thermograph.plans.readings import load_readings


def test_forecast_is_no_worse_than_the_last_value(spark, sf_mid):
    context = models.forecast_context(spark, sf_mid).toPandas()
    assert context["temperature"].max() > 1e20  # impossible values are part of the input
    out = models.temperature_forecast(spark, sf_mid).toPandas()
    keys = ["area", "building", "room"]
    assert set(map(tuple, out[keys].values)) == set(map(tuple, context[keys].values))
    last = context.rename(columns={"slice_start": "origin_slice"})[[*keys, "origin_slice", "temperature"]]
    known = out.dropna(subset=["observed_temperature"]).merge(last, on=[*keys, "origin_slice"])
    for _, step in known.groupby("step"):
        ours = (step["forecast_temperature"] - step["observed_temperature"]).abs().median()
        assert ours <= (step["temperature"] - step["observed_temperature"]).abs().median() * 1.001  # the choice uses approximate medians


def test_forecast_learns_a_known_rule_despite_impossible_values(spark):
    rng = np.random.default_rng(3)
    now, outdoor, heating = rng.uniform(10, 30, 400), rng.uniform(-5, 35, 400), rng.integers(0, 5, 400)
    rows = [(float(t), float(o), float(h), 0.0, 1.0, float(0.8 * t + 0.2 * o + 0.5 * h))
            for t, o, h in zip(now, outdoor, heating)]
    rows += [(1e30, 10.0, 0.0, 0.0, 1.0, 20.0), (20.0, 10.0, 0.0, 0.0, 1.0, 1e30)]
    pairs = spark.createDataFrame(rows, [*forecast.FEATURES, "next_temperature"])
    assert np.allclose(forecast.fit(pairs), [0.8, 0.2, 0.5, 0.0, 0.0], atol=1e-6)
    assert forecast.fit(pairs.limit(0)).tolist() == [1, 0, 0, 0, 0]


def test_forecast_steps_are_slices_apart(spark, sf_small):
    out = models.temperature_forecast(spark, sf_small, steps=2).toPandas()
    assert set(out["step"]) == {1, 2}
    assert (out["target_slice"] - out["origin_slice"]).dt.total_seconds().isin([5.0, 10.0]).all()


def test_anomaly_scores_match_pandas(spark):
    rows = [(i, "a", "b", "1", "s", float(20 + (i % 3)), 40.0 + i % 2, i) for i in range(30)]
    rows.append((99, "a", "b", "1", "s", 80.0, 40.0, 99))
    df = (spark.createDataFrame(rows, "seq long, area string, building string, room string, sensor string, "
                                      "temperature double, humidity double, t long")
          .select("seq", "area", "building", "room", "sensor", F.col("temperature").cast("float").alias("temperature"),
                  F.col("humidity").cast("float").alias("humidity"), F.timestamp_seconds("t").alias("event_ts")))
    got = anomaly.scores(df).toPandas().set_index("seq")
    t = pd.Series([r[5] for r in rows])
    med = t.median()
    mad = (t - med).abs().median()
    assert abs(got.loc[99, "sensor_z_temperature"] - (80.0 - med) / (1.4826 * mad)) < 1e-9
    assert got["score"].idxmax() == 99


def test_a_jump_of_a_steady_sensor_scores_high(spark):
    rows = [(i, "a", "b", "1", "s", 20.0 if i < 30 else 80.0, 40.0) for i in range(31)]
    df = spark.createDataFrame(rows, "seq long, area string, building string, room string, sensor string, "
                                     "temperature float, humidity float").withColumn("event_ts", F.timestamp_seconds("seq"))
    got = anomaly.scores(df).toPandas().set_index("seq")["score"]
    assert got[30] > 100 and (got[:29] == 0).all()


def test_fit_climate_model_equals_numpy(spark, sf_mid):
    table = enrich.expected_table(spark, sf_mid).where(F.col("weather_seq").isNotNull())
    rows = table.where(F.col("temperature").isNotNull() & F.col("prev_t").isNotNull()).select(
        "prev_t", "out_tempc", "heating", "cooling", F.col("temperature").cast("double").alias("y")).toPandas()
    x = np.column_stack([rows["prev_t"], rows["out_tempc"], rows["heating"], rows["cooling"], np.ones(len(rows))])
    got = {r.term: r.coefficient for r in enrich.fit_climate_model(spark, sf_mid).collect()
           if r.metric == "temperature"}
    coef = np.array([got[t] for t in ("prev", "outdoor", "heating", "cooling", "intercept")])
    x, y = x.astype(float), rows["y"].to_numpy(float)
    length = np.sqrt((x ** 2).sum(axis=0))
    length[length == 0] = 1
    best = np.linalg.lstsq(x / length, y, rcond=None)[0] / length
    assert np.sum((x @ coef - y) ** 2) <= np.sum((x @ best - y) ** 2) * (1 + 1e-9)


def test_sketch_bounds(spark, sf_mid):
    readings = load_readings(spark, sf_mid, with_device_time=True).toPandas()
    q = quality.approx_room_temperature_quantiles(spark, sf_mid).toPandas()
    readings["day"] = pd.to_datetime(readings["event_ts"]).dt.date
    for _, row in q.head(40).iterrows():
        vals = np.sort(readings[(readings.area == row.area) & (readings.building == row.building)
                                & (readings.room == row.room) & (readings.day == row.day)]
                       ["temperature"].dropna().astype(float).to_numpy())
        n = len(vals)
        assert n == row.readings
        for p, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            ranks = np.nonzero(np.isclose(vals, row[col]))[0]
            assert len(ranks) and min(abs(r + 1 - p * n) for r in ranks) <= 0.01 * n + 1
    d = quality.approx_distinct_sensors(spark, sf_mid).toPandas()
    readings["hour"] = pd.to_datetime(readings["event_ts"]).dt.floor("h")
    exact = readings.groupby(["area", "hour"]).apply(lambda g: len(set(zip(g.building, g.sensor))))
    for _, row in d.iterrows():
        truth = exact[(row.area, pd.Timestamp(row.hour_start))]
        assert abs(row.sensors_estimate - truth) <= 0.05 * truth


def test_heavy_hitters_are_exact(spark, sf_mid):
    got = quality.heavy_hitter_rooms(spark, sf_mid).toPandas()
    r = load_readings(spark, sf_mid).toPandas()
    r["day"] = pd.to_datetime(r["event_ts"]).dt.date
    counts = r.groupby(["day", "area", "building", "room"]).size().reset_index(name="n")
    totals = counts.groupby("day")["n"].transform("sum")
    want = counts[counts["n"] / totals >= 0.01]
    assert len(got) == len(want)
    assert set(zip(got.day, got.area, got.building, got.room)) == set(zip(want.day, want.area, want.building, want.room))


def test_indoor_outdoor_delta_matches_pandas(spark, sf_mid):
    w = enrich.weather_asof(spark, sf_mid).toPandas()
    r = load_readings(spark, sf_mid).select("seq", F.col("temperature").cast("double").alias("t")).toPandas()
    m = w.merge(r, on="seq")
    m = m[m.weather_seq.notna() & m.t.notna()]
    m["hour_start"] = pd.to_datetime(m["event_ts"]).dt.floor("h")
    want = m.groupby(["area", "building", "hour_start"]).agg(
        readings=("t", "size"), indoor_temperature=("t", "mean"), outdoor_tempc=("out_tempc", "mean")).reset_index()
    want["delta"] = want.indoor_temperature - want.outdoor_tempc
    got = spark_result(enrich.indoor_outdoor_delta(spark, sf_mid))
    assert_same(got, want[got.columns], ["area", "building", "hour_start"], rel=1e-6)
