"""Sinks that commit each batch or day atomically and exactly once, regardless of retries."""
