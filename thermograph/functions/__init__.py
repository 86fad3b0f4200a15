"""Column-level helpers: JSON checks, topic parsing, HVAC levels and time buckets."""
