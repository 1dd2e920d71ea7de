"""Read a rolling window of date-partitioned folders in batch or streaming mode, processing each file once."""

import sys

from pyspark import cloudpickle

from daytide.clock import ManualClock, utc
from daytide.plans.windows import (
    CustomPaths,
    DayWindow,
    HourWindow,
    PathScheme,
    TablePaths,
    rule_paths,
)
from daytide.sinks.dated import DatedFolderSink
from daytide.sinks.tables import DayTable
from daytide.sinks.writers import FolderSink, TableSink
from daytide.sources.files import FileSource, dated_files
from daytide.sources.options import NO_AGE_LIMIT
from daytide.streaming.ingest import IngestJob
from daytide.streaming.ledger import LedgerIngest, committed_ingest
from daytide.streaming.metrics import BatchMetrics

__all__ = [
    "NO_AGE_LIMIT",
    "BatchMetrics",
    "CustomPaths",
    "DatedFolderSink",
    "DayTable",
    "DayWindow",
    "FileSource",
    "FolderSink",
    "HourWindow",
    "IngestJob",
    "LedgerIngest",
    "ManualClock",
    "PathScheme",
    "TablePaths",
    "TableSink",
    "committed_ingest",
    "dated_files",
    "rule_paths",
    "utc",
]

# Pickle the helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
