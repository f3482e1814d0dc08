"""Structured Streaming jobs: incremental loads and continuously updated conversion results."""
