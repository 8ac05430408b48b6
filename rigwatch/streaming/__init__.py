"""Structured Streaming ingest from the telemetry topic into bronze and stream silver."""
