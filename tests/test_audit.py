"""The audits against statements that look at every pair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result, spark_result
from thermograph.plans import audit, sql

ROOM_DAY = ["area", "building", "room", "day"]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_bridge(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_result(audit.audit_bridge(spark, data_dir, f"{tmp_path}/messages"))
    assert_same(got, duckdb_result(data_dir, sql.AUDIT_BRIDGE_SQL), ["area", "building", "day"])
    lost = spark.read.parquet(f"{tmp_path}/messages").where(F.col("outcome") == "lost")
    assert lost.count() == got["lost"].sum() and (got.unreadable + got.landed + got.lost == got.sent).all()


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_room_controllers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_result(audit.audit_room_controllers(spark, data_dir))
    assert_same(got, duckdb_result(data_dir, sql.AUDIT_ROOM_CONTROLLERS_SQL), ROOM_DAY)
    assert (got.agreeing + got.differing + got.missing == got.slices).all() and got.agreeing.sum() > 0
