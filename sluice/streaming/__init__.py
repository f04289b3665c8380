"""Structured Streaming jobs: the newest version and version count per key over a stream of versions."""
