"""Incremental versions of the line-driven jobs, on Structured Streaming."""
