"""Readers for time-windowed files, file listings, Spark metadata logs and the store's catalog tables."""
