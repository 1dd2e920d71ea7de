"""Streaming jobs over a rolling window: ingestion, recovery, cleanup, and state retained beyond the window."""
