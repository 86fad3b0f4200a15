"""Table writers: partitioned, rerunnable and idempotent."""
