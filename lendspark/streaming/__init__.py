"""Structured Streaming jobs that keep the reporting tables current as rows arrive."""
