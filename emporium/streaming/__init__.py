"""Incremental daily figures maintained by Structured Streaming jobs."""
