"""Structured Streaming jobs: metric snapshots, topic replay and landing arrivals."""
