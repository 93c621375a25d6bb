"""Structured Streaming versions of the log-driven analyses."""
