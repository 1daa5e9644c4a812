"""Structured Streaming jobs: per-batch and stateful counts, restartable sinks, custom sources."""
