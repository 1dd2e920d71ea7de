"""Trace possible lateral movement from the hosts that suspicious IP addresses signed in to."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.operators.graphs import find_shortest_paths
from daytide.operators.indicators import Suspects
from daytide.sources.catalog import REPORT_DAY, Catalog
from daytide.sources.zones import SIGNIN


def trace_hosts(signins: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return each reachable ``host`` with its nearest ``entry_host`` and the distance in ``hops``.

    Each successful sign-in from one host to another is an edge in the graph.
    """
    successes = signins.filter(
        (F.col("outcome") == "success") & F.col("host").isNotNull()
    )
    entry_hosts = Suspects(indicators).summarize(successes, ["host"])
    edges = successes.filter(F.col("from_host") != F.col("host")).select(
        "from_host", "host"
    )
    return find_shortest_paths(edges, entry_hosts.select("host")).toDF(
        "host", "hops", "entry_host"
    )


def host_reach(
    spark: SparkSession, folder: str, days: int = 30, end: date = REPORT_DAY
) -> DataFrame:
    """Run :func:`trace_hosts` over a window of the catalog's sign-ins."""
    catalog = Catalog(spark, folder)
    return trace_hosts(catalog.content(SIGNIN, days, end), catalog["indicators"])
