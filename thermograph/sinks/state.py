"""The current sensor-state table, maintained by merging batches of events.

Each row is one sensor: its room, power state and ``since`` (the start of its
current interval), plus the position ``(t, kind, seq)`` of the last event
applied to it. A merge applies only events after that position, on top of the
stored state (carried in as a first event), so re-merging a batch or merging
an overlapping one changes nothing. Batches are expected in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators import sensors
from thermograph.sinks.tables import VersionedTable

STATE_COLUMNS = ["area", "building", "sensor", "room", "is_on", "since"]
POSITION = ["last_t", "last_kind", "last_seq"]


class SensorStateTable:
    def __init__(self, path: str):
        self.table = VersionedTable(path)

    def current(self, spark: SparkSession) -> DataFrame | None:
        t = self.table.read(spark)
        return None if t is None else t.select(*STATE_COLUMNS)

    def merge(self, spark: SparkSession, commands: DataFrame, disconnect_events: DataFrame) -> None:
        """Merge a batch of commands (``parse`` form) and sensor disconnects into the table."""
        state = self.table.read(spark)
        attach_sensors = (commands.where(F.col("command") == "attach")
                          .select("area", "building", "sensor"))
        known = attach_sensors if state is None else attach_sensors.unionByName(
            state.select("area", "building", "sensor"))
        known = known.distinct()
        attach = commands.where(F.col("command") == "attach").select(
            "seq", "area", "building", "sensor", "command", "room", "cmd_ts")
        power = (commands.where(F.col("command").isin("on", "off")).drop("sensor", "room")
                 .join(known, on=["area", "building"], how="inner")
                 .withColumn("room", F.lit(None).cast("string"))
                 .select("seq", "area", "building", "sensor", "command", "room", "cmd_ts"))
        events = sensors.sensor_events(attach.unionByName(power), disconnect_events,
                                       None if state is None else state.select(*STATE_COLUMNS))
        if state is not None:
            position = state.select(*sensors.SENSOR_KEYS, *POSITION)
            events = events.join(position, on=sensors.SENSOR_KEYS, how="left")
            after = (F.col("last_t").isNull() | (F.col("kind") == sensors.KIND_STATE)
                     | (F.struct("t", "kind", "seq") > F.struct(F.col("last_t").alias("t"),
                                                                F.col("last_kind").alias("kind"),
                                                                F.col("last_seq").alias("seq"))))
            events = events.where(after).drop(*POSITION)
        applied = (events.where(F.col("kind") != sensors.KIND_STATE)
                   .groupBy(*sensors.SENSOR_KEYS)
                   .agg(F.max(F.struct("t", "kind", "seq")).alias("_pos")))
        latest = sensors.current_state(sensors.history(events))
        new = (latest.join(applied, on=sensors.SENSOR_KEYS, how="left")
               .select(*STATE_COLUMNS, F.col("_pos.t").alias("last_t"),
                       F.col("_pos.kind").alias("last_kind"), F.col("_pos.seq").alias("last_seq")))
        if state is not None:
            new = (new.alias("n").join(state.alias("o"), on=sensors.SENSOR_KEYS, how="full_outer")
                   .select(*sensors.SENSOR_KEYS,
                           *[F.when(F.col("n.since").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))
                             .alias(c) for c in ("room", "is_on", "since")],
                           *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in POSITION]))
        self.table.write_next(spark, new)
