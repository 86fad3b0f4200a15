"""MQTT topic parsing and matching as Column expressions.

Topics carry identity: ``area/{a}/building/{b}/room/{r}/sensor/{s}/measure`` once a
message leaves its building, and ``room/{r}/...``, ``sensors/on|off`` and
``weather`` inside it. Levels are split on ``/`` and compared exactly
(case-sensitive, no trimming); Spark's ``split`` with limit -1 keeps empty and
trailing levels, so ``a//b`` and ``a/b/`` keep their empty level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def levels(topic: Column) -> Column:
    """The topic's levels as an array of strings, empty levels included."""
    return F.split(topic, "/", -1)


def level(parts: Column, index: int) -> Column:
    """One level by zero-based index; null when the topic is shorter."""
    return F.get(parts, index)


def _matches_template(parts: Column, template: list[str | None]) -> Column:
    """Levels equal the template; ``None`` marks a non-empty variable level."""
    cond = F.size(parts) == F.lit(len(template))
    for i, fixed in enumerate(template):
        if fixed is None:
            cond = cond & (F.length(level(parts, i)) > 0)
        else:
            cond = cond & (level(parts, i) == F.lit(fixed))
    return cond


# Level layout of a qualified measure topic; None marks area, building, room, sensor.
QUALIFIED_MEASURE = ["area", None, "building", None, "room", None, "sensor", None, "measure"]
# Level layouts of a building's local topics.
LOCAL_MEASURE = ["room", None, "sensor", None, "measure"]
LOCAL_ATTACH = ["room", None, "sensor", None, "attach"]
LOCAL_HVAC = ["room", None, "hvac"]


def qualified_measure_location(key: Column) -> Column:
    """Parse a qualified measure topic into ``struct(valid, area, building, room, sensor)``.

    ``valid`` is true only for exactly ``area/A/building/B/room/R/sensor/S/measure``
    with non-empty levels; the four ids are null otherwise. A null key is invalid.
    """
    return measure_location(levels(key))


def measure_location(parts: Column) -> Column:
    """``qualified_measure_location`` of a key given by its ``levels``."""
    valid = F.coalesce(_matches_template(parts, QUALIFIED_MEASURE), F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, level(parts, 1)).alias("area"),
        F.when(valid, level(parts, 3)).alias("building"),
        F.when(valid, level(parts, 5)).alias("room"),
        F.when(valid, level(parts, 7)).alias("sensor"),
    )


def is_local_measure(topic: Column) -> Column:
    """``room/R/sensor/S/measure`` with non-empty R and S."""
    return F.coalesce(_matches_template(levels(topic), LOCAL_MEASURE), F.lit(False))


def classify_local_topic(topic: Column) -> Column:
    """Classify a building-local topic: ``struct(kind, room, sensor)``.

    The first rule that holds wins: attach (numeric room and sensor ids), on,
    off, weather, hvac, measure; anything else is ``unhandled``.
    """
    parts = levels(topic)
    room, sensor = level(parts, 1), level(parts, 3)
    is_attach = (_matches_template(parts, LOCAL_ATTACH)
                 & room.rlike("^[0-9]+$") & sensor.rlike("^[0-9]+$"))
    is_hvac = _matches_template(parts, LOCAL_HVAC)
    is_measure = _matches_template(parts, LOCAL_MEASURE)
    kind = (F.when(topic.isNull(), F.lit("unhandled"))
            .when(is_attach, F.lit("attach"))
            .when(topic == F.lit("sensors/on"), F.lit("on"))
            .when(topic == F.lit("sensors/off"), F.lit("off"))
            .when(topic == F.lit("weather"), F.lit("weather"))
            .when(is_hvac, F.lit("hvac"))
            .when(is_measure, F.lit("measure"))
            .otherwise(F.lit("unhandled")))
    return F.struct(
        kind.alias("kind"),
        F.when(kind.isin("attach", "hvac", "measure"), room).alias("room"),
        F.when(kind.isin("attach", "measure"), sensor).alias("sensor"),
    )


def matches_filter(topic: Column, subscription: str) -> Column:
    """MQTT subscription matching: ``+`` is any one level, a final ``#`` any remainder.

    A final ``#`` also matches the parent level itself (``room/#`` matches
    ``room``), a lone ``#`` matches every topic, and ``+`` or ``#`` inside a
    level are literal characters.
    """
    filter_levels = subscription.split("/")
    parts = levels(topic)
    multi = filter_levels[-1] == "#"
    fixed = filter_levels[:-1] if multi else filter_levels
    if multi:
        cond = F.size(parts) >= F.lit(len(fixed))
    else:
        cond = F.size(parts) == F.lit(len(fixed))
    for i, lvl in enumerate(fixed):
        if lvl != "+":
            cond = cond & (level(parts, i) == F.lit(lvl))
    return F.coalesce(cond, F.lit(False))


def qualify(area: Column, building: Column, topic: Column) -> Column:
    """Prefix a local topic with its area and building, as the broker bridge does."""
    return F.concat(F.lit("area/"), area, F.lit("/building/"), building, F.lit("/"), topic)
