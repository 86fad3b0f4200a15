"""Readers for the landed broker logs."""

from thermograph.sources.tables import (
    BUILDING_LOG_SCHEMA,
    CONNECTION_LOG_SCHEMA,
    MEASURE_LOG_SCHEMA,
    building_log,
    connection_log,
    measure_log,
    read_table,
    table_path,
)

__all__ = [
    "BUILDING_LOG_SCHEMA",
    "CONNECTION_LOG_SCHEMA",
    "MEASURE_LOG_SCHEMA",
    "building_log",
    "connection_log",
    "measure_log",
    "read_table",
    "table_path",
]
