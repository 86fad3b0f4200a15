"""The daily room report after any split into batches."""

from __future__ import annotations

from tests.compare import assert_same, duckdb_result, spark_result
from thermograph.plans import control, sql
from thermograph.sources.tables import MEASURE_LOG_SCHEMA

KEY = ["area", "building", "room", "day"]


def test_comfort_minutes(spark, odd_dir):
    assert_same(spark_result(control.room_comfort_minutes(spark, odd_dir)), duckdb_result(odd_dir, sql.ROOM_COMFORT_MINUTES_SQL), KEY)
