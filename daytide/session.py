"""Spark session configuration, the shared work folder and DataFrame helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_FILE_OPEN_COST = 512 * 1024
_MIN_CLUSTER_TASKS = 200
_settings_lock = threading.RLock()

Keep = Callable[[DataFrame], DataFrame]
"""A function that materializes an intermediate DataFrame for reuse."""


def local_session(
    name: str = "daytide", cpus: int = 8, memory: str = "8g", task_attempts: int = 1
) -> SparkSession:
    """Get or create a local-mode session with minimal logging, for experiments and tests."""
    master = (
        f"local[{cpus}]" if task_attempts == 1 else f"local[{cpus},{task_attempts}]"
    )
    spark = (
        SparkSession.builder.master(master)
        .appName(name)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cpus)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", 1_000)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def task_slots(spark: SparkSession) -> int:
    """Return the parallelism for file-level work. A minimum applies on clusters, which may still be scaling up."""
    slots = spark.sparkContext.defaultParallelism
    return slots if on_one_machine(spark) else max(slots, _MIN_CLUSTER_TASKS)


@contextmanager
def settings(
    spark: SparkSession,
    defaults: Mapping[str, object],
    required: Mapping[str, object] | None = None,
) -> Iterator[None]:
    """Temporarily apply session settings. ``required`` overrides the user's values; ``defaults`` does not."""
    with _settings_lock:
        overrides = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        overrides.update(required or {})
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def tune_session(spark: SparkSession) -> None:
    """Tune a session for many small files and skewed joins, without overriding user settings.

    The settings are not restored, because lazy DataFrames and running streams read them long after being defined.
    """
    defaults = {
        # By default, Spark launches one listing task per path and writes one output file per 32 small input files.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": task_slots(spark),
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST,
        # By default, AQE skips skew join optimization when the next step groups by the join key.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))


def stream_defaults(spark: SparkSession) -> dict[str, object]:
    """Return the default settings a streaming query captures at startup. State is stored on disk, not on the heap."""
    defaults: dict[str, object] = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Report progress for idle polls too, at an interval short enough to capture every slow listing.
        "spark.sql.streaming.noDataProgressEventInterval": "2s",
        # Delay before an idle query polls its manifests again. Object stores charge per request.
        "spark.sql.streaming.pollingDelay": (
            "25ms" if on_one_machine(spark) else "500ms"
        ),
    }
    if on_one_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = task_slots(spark)
    return defaults


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    removed when the process exits.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _settings_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured_dir or _get_temp_folder(spark))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def has_shared_folder(spark: SparkSession) -> bool:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return bool(checkpoint_dir) or on_one_machine(spark)


def _get_temp_folder(spark: SparkSession) -> str:
    if not on_one_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="daytide-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def never_broadcast(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that is much larger than its input, such as a file listing.

    Spark estimates the output size from the input size and would otherwise broadcast it.
    """
    return frame.hint("merge")


def as_schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it is treated literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(as_schema(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )
