"""Structured Streaming jobs: keyed state, exactly-once file and table sinks, restarts."""
