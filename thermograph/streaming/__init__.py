"""Structured Streaming jobs: checkpointed, restartable, each output written once."""
