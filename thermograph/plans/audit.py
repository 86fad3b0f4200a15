"""Audit jobs over the landed feed and the buildings' local traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph import session
from thermograph.operators import audit, messages
from thermograph.plans.control import hvac_settings
from thermograph.plans.readings import load_readings
from thermograph.sources import tables


def audit_bridge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Local measures lost on their way to the backend, per building and day.

    Every message is written to ``table_path`` (default: a fresh folder below the
    checkpoint root) with its outcome, one folder each, so the lost ones can be resent.
    """
    readings = load_readings(spark, data_dir)
    path = table_path or session.scratch_path(spark, "bridged-messages")
    checked = audit.bridged_messages(tables.building_log(spark, data_dir), readings)
    checked.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return audit.bridge_report(spark.read.schema(checked.schema).parquet(path))


def audit_room_controllers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published settings compared with those the readings call for, per room and day."""
    return audit.controller_report(hvac_settings(spark, data_dir), messages.valid_settings(tables.building_log(spark, data_dir)))
