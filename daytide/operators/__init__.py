"""Batch jobs for maintaining ingested data, auditing readers and analyzing the file store.

Each report has two forms: a DataFrame transformation, and a ``(spark, folder)`` entry point that runs
it on a :class:`~daytide.sources.catalog.Catalog`. The ``*_sql`` modules contain equivalent DuckDB
queries, which the tests use as reference implementations.
"""
