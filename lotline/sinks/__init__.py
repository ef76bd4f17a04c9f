"""Idempotent Parquet sinks: reruns and restarts neither duplicate nor lose rows."""
