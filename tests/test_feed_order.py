"""The measure stream keeps every record, whatever order files land in."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from thermograph.functions.json import with_parsed_object
from thermograph.sources.tables import MEASURE_LOG_SCHEMA
from thermograph.streaming.windows import measure_stream


def test_late_files_lose_nothing_and_copies_go(spark, tmp_path):
    start = datetime(2026, 3, 3, 12)

    def land(name: str, first: int, hours: int) -> None:
        rows = [(k, "area/a/building/b/room/1/sensor/1/measure", "{}", start + timedelta(hours=hours, seconds=k))
                for k in range(first, first + 10)]
        spark.createDataFrame(rows + rows[:2], MEASURE_LOG_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(f"{tmp_path}/feed")

    def run() -> list[int]:
        (measure_stream(spark, f"{tmp_path}/feed", max_files_per_trigger=1).writeStream.format("parquet")
         .option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/state")
         .trigger(availableNow=True).start().awaitTermination())
        return sorted(r.seq for r in spark.read.parquet(f"{tmp_path}/out").collect())

    land("a", 0, 0)
    land("b", 10, 5)
    assert run() == list(range(20))
    land("c", 20, -30)  # older than anything read so far, after a restart
    assert run() == list(range(30))


@pytest.mark.parametrize("payload, ok", [('{"t":1.5}', True), (' {"t":1.5} \n', True), ('{"t":1.5}] x}', False),
                                         ('{"t":1.5,"tags":["a"]}', True), ('{"t":1.5}, {"t":2}', False),
                                         ('{"t":1.5},"b":{"c":[]}', False)])
def test_one_object_and_nothing_else(spark, payload, ok):
    parsed = with_parsed_object(spark.createDataFrame([(payload,)], "p string"), "p", "t double", "o").first()
    assert (parsed.o is not None) == ok
