"""Building-log jobs against independent DuckDB statements and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result, spark_result
from thermograph.operators import messages
from thermograph.plans import building as jobs
from thermograph.plans import sql

SQL_CASES = [
    (jobs.classify_messages, sql.CLASSIFY_MESSAGES_SQL, ["seq"]),
    (jobs.parse_commands, sql.PARSE_COMMANDS_SQL, ["seq"]),
    (jobs.validate_weather, sql.VALIDATE_WEATHER_SQL, ["seq"]),
    (jobs.validate_hvac, sql.VALIDATE_HVAC_SQL, ["seq"]),
    (jobs.current_weather, sql.CURRENT_WEATHER_SQL, ["area", "building"]),
    (jobs.latest_room_setting, sql.LATEST_ROOM_SETTING_SQL, ["area", "building", "room"]),
    (jobs.hvac_setting_changes, sql.HVAC_SETTING_CHANGES_SQL, ["seq"]),
    (jobs.message_volume, sql.MESSAGE_VOLUME_SQL, ["area", "building", "hour_start", "kind"]),
    (jobs.bridge_building_measures, sql.BRIDGE_BUILDING_MEASURES_SQL, ["seq"]),
]


@pytest.mark.parametrize("job,statement,keys", SQL_CASES, ids=lambda x: getattr(x, "__name__", None))
def test_matches_sql(spark, sf_mid, job, statement, keys):
    assert_same(spark_result(job(spark, sf_mid)), duckdb_result(sf_mid, statement), keys)


def _log(spark, topics_payloads):
    rows = [(i, "a", "b", t, p, None) for i, (t, p) in enumerate(topics_payloads)]
    return (spark.createDataFrame(rows, "seq long, area string, building string, topic string, "
                                        "payload string, client_id string")
            .withColumn("ingest_ts", F.current_timestamp()))


TOPICS = [
    ("room/1/sensor/2/attach", "attach", "1", "2"),
    ("room/a/sensor/2/attach", "unhandled", None, None),
    ("sensors/on", "on", None, None),
    ("sensors/ON", "unhandled", None, None),
    ("sensors/off", "off", None, None),
    ("weather", "weather", None, None),
    ("room/1/hvac", "hvac", "1", None),
    ("room/1/x/hvac", "unhandled", None, None),
    ("room/1/sensor/2/measure", "measure", "1", "2"),
    ("room/1/display", "unhandled", None, None),
]


@pytest.mark.parametrize("topic,kind,room,sensor", TOPICS)
def test_classify_rules(spark, topic, kind, room, sensor):
    row = messages.classify(_log(spark, [(topic, "")])).collect()[0]
    assert (row.kind, row.room, row.sensor) == (kind, room, sensor)


FILTERS = [
    ("room/+/hvac", "room/1/hvac", True),
    ("room/+/hvac", "room/1/x/hvac", False),
    ("room/+/hvac", "room//hvac", True),
    ("room/#", "room", True),
    ("room/#", "room/1/hvac", True),
    ("room/#", "rooms/1", False),
    ("#", "anything/at/all", True),
    ("room/a+/hvac", "room/a+/hvac", True),
    ("room/a+/hvac", "room/ab/hvac", False),
    ("Room/+/hvac", "room/1/hvac", False),
]


@pytest.mark.parametrize("subscription,topic,kept", FILTERS)
def test_topic_filter_rules(spark, subscription, topic, kept):
    assert messages.topic_filter(_log(spark, [(topic, "")]), subscription).count() == int(kept)


def test_room_filter_ignores_case_and_needs_the_slash(spark):
    log = _log(spark, [("room/1/hvac", ""), ("ROOM/1/sensor/4/measure", ""), ("room/10/hvac", "")])
    assert sorted(r.topic for r in messages.room_filter(log, "1").collect()) == \
        ["ROOM/1/sensor/4/measure", "room/1/hvac"]


WEATHER = [
    ('{"humidity":60,"tempc":12.5}', True, None, "not_float"),
    ('{"humidity":60.0,"tempc":12.5}', True, None, None),
    ('{"humidity":"60","tempc":12.5}', False, "bad_field", "bad_field"),
    ('{"humidity":60.5}', False, "bad_field", "bad_field"),
    ('{"humidity":60.5,"tempc":null}', False, "bad_field", "bad_field"),
    ('<html>502 Bad Gateway</html>', False, "bad_json", "bad_json"),
    ('{"humidity":1e1,"tempc":2.5,"extra":"x"}', True, None, None),
]


@pytest.mark.parametrize("payload,ok,reason,strict_reason", WEATHER)
def test_weather_rules(spark, payload, ok, reason, strict_reason):
    log = _log(spark, [("weather", payload)])
    row = messages.validate_weather(log).collect()[0]
    assert (row.accepted, row.reason) == (ok, reason)
    strict = messages.validate_weather(log, strict=True).collect()[0]
    assert strict.reason == strict_reason


HVAC = [
    ('{"heating":1,"ventilation":0,"cooling":0}', True, None),
    ('{"heating":1.0,"cooling":0,"ventilation":0}', False, "bad_field"),
    ('{"heating":1}', False, "bad_field"),
    ('{"heating":"2","ventilation":0,"cooling":0}', False, "bad_field"),
    ('{"heating":2147483648,"ventilation":0,"cooling":0}', False, "bad_field"),
    ('{"heating":1e0,"ventilation":0,"cooling":0}', False, "bad_field"),
    ('not json', False, "bad_json"),
]


@pytest.mark.parametrize("payload,ok,reason", HVAC)
def test_hvac_rules(spark, payload, ok, reason):
    row = messages.validate_hvac(_log(spark, [("room/1/hvac", payload)])).collect()[0]
    assert (row.accepted, row.reason) == (ok, reason)
