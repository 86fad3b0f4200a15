"""Building telemetry analytics on Apache Spark.

Sensors publish temperature and humidity readings on MQTT topics; a room controller
turns them into heating, cooling and ventilation settings; a dashboard switches
sensors on and off; a poller publishes the outdoor weather. This package decodes,
validates, aggregates and joins those message logs as Spark DataFrame jobs, in batch
and as Structured Streaming queries.

Layout:

* ``sources``    -- readers for the landed logs (fixed schemas, batch and stream).
* ``functions``  -- Column-level helpers: JSON checks, topic parsing, HVAC levels.
* ``operators``  -- DataFrame -> DataFrame transformations (decode, windows, slices,
                    as-of joins, sensor histories, sketches).
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming jobs with checkpoints.
* ``sinks``      -- partitioned, idempotent table writers.
"""

__version__ = "0.1.0"
