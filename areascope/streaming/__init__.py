"""Structured Streaming jobs that keep report and register tables current."""
