"""Streaming sources, exactly-once sinks, per-key state and the streaming jobs."""
