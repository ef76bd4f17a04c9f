"""Spark ML models. Each has a small, fixed number of parameters regardless of data size."""
