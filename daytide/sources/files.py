"""Read a rolling window of files as a batch DataFrame, a stream or a file listing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytide.clock import DateOrDatetime, utc_now
from daytide.functions import records
from daytide.functions.paths import is_hidden, relative_path, within_depth
from daytide.plans import templates
from daytide.plans.windows import DEFAULT_DAYS, DEFAULT_TIME_ZONE, DayWindow, PathScheme
from daytide.session import (
    Keep,
    as_schema,
    empty_frame,
    materialize,
    quoted,
    task_slots,
    tune_session,
)
from daytide.sources import globs, manifests, odd_names
from daytide.sources.listing import (
    SINK_LOG,
    is_visible,
    list_patterns,
    stat_required_files,
    text_frame,
)
from daytide.sources.options import (
    NO_AGE_LIMIT,
    ONE_OBJECT_PER_LINE,
    RECORDS_FIELD,
    WITH_FILE_OFFSET,
    ReaderOptions,
)
from daytide.sources.storage import Folder, Scratch

SINK_CLEANUP_ERROR = "A streaming sink's files cannot be deleted or archived: its commit log still names them."
UNCOMMITTED_FILES_ERROR = "A streaming sink writes these folders, and this stream would read its uncommitted files."

_LINE_SCHEMA = "line string"
_LINE_FORMATS = ("json", "csv", "text")
_PARSING_OPTIONS = (ONE_OBJECT_PER_LINE.lower(), "header", "mode")
_NO_FILES_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_FILE_INFO = "_file struct<uri: string, modified_at: timestamp, offset: long>"
_JOB_COLUMNS = ("run_at", "batch_id")
_RECURSIVE_OPTIONS = {"recursivefilelookup": "true"}
# By default, Parquet allocates a 64 KiB buffer per page and fetches each file's columns on separate threads.
_SMALL_FILE_OPTIONS = {
    "io.file.buffer.size": "4096",
    "parquet.hadoop.vectored.io.enabled": "false",
}
_SMALL_FILES_PER_TASK = 2_000

Loader = Callable[[str, StructType | None], DataFrame]


@dataclass(frozen=True)
class FileSource:
    """A source of files of one format under ``root``, in the folders that ``scheme`` selects at a given time.

    It uses native Spark scans, so filters and projections are pushed down, and ``options`` are Spark's
    reader and file source options. With ``file_columns``, each row also gets its file's ``path``
    (relative to the root), ``modified_at`` and any columns the scheme extracts from the path, such as
    ``path_date``. A data field that collides with one of those names is renamed to ``record_<name>``.

    ``inventory`` returns a DataFrame of any size whose ``path`` column lists additional files as literal paths
    relative to the root. Jobs call it before each poll and ingest those files like the ones in the window.
    """

    root: str
    scheme: PathScheme
    format: str
    schema: StructType | str | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    file_columns: bool = True
    inventory: Callable[[], DataFrame] | None = None

    def __post_init__(self) -> None:
        if not self.format:
            raise ValueError("A file format is required, such as json, parquet or csv.")
        object.__setattr__(self, "options", ReaderOptions(self.options))
        if self.options.text(RECORDS_FIELD):
            if self.format.lower() != "json" or self.schema is None:
                raise ValueError(
                    f"{RECORDS_FIELD} needs the format json and the schema of one record."
                )
            self.options["multiline"] = "true"
        self.options.check()

    def with_options(self, **options: object) -> FileSource:
        """Return a copy with the given options merged in. A value of ``None`` removes an option."""
        return replace(
            self,
            options={
                **self.options,
                **{key.lower(): value for key, value in options.items()},
            },
        )

    def with_window(self, **overrides: object) -> FileSource:
        """Return a copy with updated window settings, such as ``days`` or ``time_zone``."""
        return replace(self, scheme=replace(self.scheme, **overrides))

    def as_lines(self) -> FileSource:
        """Return a source that reads the files as raw text into a ``line`` column. Binary formats are unchanged."""
        if self.format.lower() not in _LINE_FORMATS:
            return self
        options = {
            key: value
            for key, value in self.options.items()
            if key not in _PARSING_OPTIONS
        }
        return replace(self, format="text", schema=_LINE_SCHEMA, options=options)

    def declared_schema(self) -> StructType:
        if self.schema is None:
            raise ValueError("A stream needs a declared schema; it is never inferred.")
        return as_schema(self.schema)

    def glob(self, spark: SparkSession, at: DateOrDatetime) -> str:
        """Return the glob that Spark lists at time ``at``. It changes if and only if the window moves."""
        return globs.source_glob(Folder(spark, self.root), self.scheme.patterns(at))

    def sink_logs(self, spark: SparkSession, at: DateOrDatetime) -> list[str]:
        """Return the root-relative paths of streaming file sink commit logs in or above the window's folders."""
        inner_logs = Folder(spark, self.root).folders_matching(
            f"{self.glob(spark, at)}/{SINK_LOG}"
        )
        return (
            [*inner_logs, outer_log]
            if (outer_log := self.outer_log(spark))
            else inner_logs
        )

    def outer_log(self, spark: SparkSession) -> str | None:
        """Return the commit log above the window's folders, if they are partitions of a streaming sink."""
        log_path = f"{self.scheme.folder()}/{SINK_LOG}".lstrip("/")
        return log_path if Folder(spark, self.root).exists(log_path) else None

    def admits(self, path: Column, skip: int = 0) -> Column:
        """Return a predicate that excludes files that Spark lists but the patterns do not select.

        These are hidden files and, unless recursive lookup is requested, files in subfolders.
        ``skip`` is the number of leading segments in ``path`` before its root-relative part.
        """
        depth = self.scheme.depth()
        predicate = F.lit(True)
        if self.options.text("pathGlobFilter"):
            predicate = ~is_hidden(path)
        if depth is not None and self.options.flag("recursiveFileLookup"):
            return predicate & ~path.rlike(rf"\A(?:[^/]*+/){{{skip + depth},}}[_.]")
        return (
            predicate
            if depth is None
            else predicate & within_depth(path, skip + depth + 1)
        )

    def read(
        self,
        spark: SparkSession,
        at: DateOrDatetime | None = None,
        hints: str | None = None,
    ) -> DataFrame:
        """Read the current contents of the window's files. A window without files returns an empty DataFrame.

        If no schema is declared, it is inferred from the window's files. ``hints`` is then a DDL string
        of fields that override the inferred types and are included even if no file contains them.
        """
        root = Folder(spark, self.root).uri
        at = at or utc_now()
        if self.scheme.is_table:
            load_paths = _literal(
                root, self.files(spark, at).select("path").toArrow()["path"].to_pylist()
            )
        else:
            load_paths = [self.glob(spark, at)]
        schema = (
            self._inferred(spark, load_paths, hints)
            if self.schema is None
            else self.schema
        )
        # A recursive lookup, pruned by depth, prevents partition discovery on subfolders like hour=5.
        recursive = self.scheme.depth() is not None and not self.options.text(
            "basePath"
        )
        load = self._batch_loader(
            spark, load_paths, _RECURSIVE_OPTIONS if recursive else {}
        )
        return self._decode(root, as_schema(schema), load)

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read specific files, given as literal paths relative to the root. All files must exist."""
        if self._needs_manifest(spark, len(paths)):
            return self.read_named(text_frame(spark, "path", paths), len(paths))
        return self._read_targets(spark, _literal(Folder(spark, self.root).uri, paths))

    def read_named(self, paths_df: DataFrame, max_files: int) -> DataFrame:
        """Like :meth:`read_files`, for a DataFrame with up to ``max_files`` values in its ``path`` column.

        Large path lists are passed through manifests where possible, to avoid collecting them to the driver.
        """
        spark = paths_df.sparkSession
        paths_df = paths_df.select("path")
        root = Folder(spark, self.root).uri
        if not self._needs_manifest(spark, max_files):
            return self._read_targets(
                spark,
                _literal(root, sorted(set(paths_df.toArrow()["path"].to_pylist()))),
            )
        # Spark reads a manifest only once, when it plans the scan.
        with Scratch(spark) as scratch:
            files_df = stat_required_files(
                paths_df.filter(is_visible()).distinct(), root
            )
            small_paths, other_paths = manifests.write_manifests_by_size(
                files_df, root, scratch
            )
            return self._read_small(spark, small_paths, max_files).unionAll(
                self._read_targets(spark, other_paths)
            )

    def _read_small(
        self, spark: SparkSession, load_paths: list[str], max_files: int
    ) -> DataFrame:
        """Read small files and coalesce them into fewer partitions.

        Otherwise Spark would launch a task and write a file for every few dozen inputs, however small they are.
        """
        num_slots = task_slots(spark)
        df = replace(self, options=_SMALL_FILE_OPTIONS | self.options)._read_targets(
            spark, load_paths
        )
        return df.coalesce(
            num_slots * -(-max_files // (num_slots * _SMALL_FILES_PER_TASK))
        )

    def _needs_manifest(self, spark: SparkSession, num_files: int) -> bool:
        exceeds_threshold = num_files > manifests.MANY_FILES
        return (
            exceeds_threshold
            and not self.options.text("basePath")
            and manifests.can_share_manifests(spark)
        )

    def _read_targets(self, spark: SparkSession, load_paths: list[str]) -> DataFrame:
        load = self._batch_loader(
            spark,
            load_paths,
            {} if self.options.text("basePath") else _RECURSIVE_OPTIONS,
            must_exist=True,
        )
        return self._decode(
            Folder(spark, self.root).uri, self.declared_schema(), load, listed=False
        )

    def read_manifest(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the files listed in one of the manifest folders returned by :func:`.write_manifests`."""
        load = self._batch_loader(
            spark,
            [folder],
            {**_RECURSIVE_OPTIONS, "pathglobfilter": "*"},
            must_exist=True,
        )
        return self._decode(
            Folder(spark, self.root).uri, self.declared_schema(), load, listed=False
        )

    def stream(
        self, spark: SparkSession, at: DateOrDatetime | None = None
    ) -> DataFrame:
        """Stream new files from the window at time ``at``. Use an ``IngestJob`` to advance the window.

        The stream unions two native Spark file sources, one of them for names with special characters
        (see :mod:`.odd_names`). Both list the day folders recursively, so that no folder name can break them,
        and files outside the patterns are pruned without being read. Neither has a file age limit.

        With a rate limit, ``maxFileAge`` or ``fileNameOnly``, a single source without pruning is used so that these
        options apply exactly. It then fails on file names that it cannot read correctly; an ``IngestJob`` does not.
        """
        schema = self.declared_schema()
        root = Folder(spark, self.root)
        at = at or utc_now()
        glob = self.glob(spark, at)
        self.options.warn_of_losses(self.scheme.span())
        if self.sink_logs(spark, at):
            raise ValueError(
                SINK_CLEANUP_ERROR
                if self.options.cleanup != "off"
                else UNCOMMITTED_FILES_ERROR
            )

        # Spark treats pruned files as processed: they count toward rate limits, age out others and get cleaned up.
        preserve_options = (
            self.scheme.depth() is None
            or self.options.needs_own_lookup
            or self.options.selects_files
        )
        options = (
            self.options
            if preserve_options
            else self.with_options(
                **_RECURSIVE_OPTIONS, maxFileAge=NO_AGE_LIMIT
            ).options
        )
        source_specs = odd_names.split_by_name(
            root.uri, glob, self.scheme.patterns(at), options
        )

        def load(file_format: str, file_schema: StructType) -> DataFrame:
            tune_session(spark)
            regular_df, *special_dfs = (
                spark.readStream.load(
                    path, file_format, file_schema, **options.for_stream() | overrides
                )
                for path, overrides in source_specs
            )
            if not options.flag("recursiveFileLookup"):
                regular_df = odd_names.reject_metachar_paths(regular_df)
            scan_dfs = [
                df.select("*", _file_info()) for df in (regular_df, *special_dfs)
            ]
            return reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), scan_dfs
            )

        return self._decode(root.uri, schema, load)

    def stream_manifests(
        self, spark: SparkSession, folders: Sequence[str]
    ) -> DataFrame:
        """Stream the files added to the :class:`.Manifest` in each of the given folders."""
        root = Folder(spark, self.root).uri
        options = self.options.for_chosen_files() | manifests.STREAM_OPTIONS

        def load(file_format: str, file_schema: StructType) -> DataFrame:
            tune_session(spark)
            scan_dfs = (
                spark.readStream.load(folder, file_format, file_schema, **options)
                for folder in folders
            )
            file_metadata = manifests.resolve_original_file(_file_info(), root).alias(
                "_file"
            )
            return reduce(
                DataFrame.unionAll, (df.select("*", file_metadata) for df in scan_dfs)
            )

        # An inventory may list files at any depth. Without one, a batch that predates the manifests may need pruning.
        return self._decode(
            root, self.declared_schema(), load, listed=self.inventory is None
        )

    def files(self, spark: SparkSession, at: DateOrDatetime | None = None) -> DataFrame:
        """Return ``path, depth, modified_at, size_bytes`` and the scheme's columns without reading file contents."""
        files_df = self.listing(spark, at or utc_now()).drop("sink_log")
        return files_df.withColumns(self.scheme.columns(F.col("path")))

    def listing(
        self,
        spark: SparkSession,
        at: DateOrDatetime,
        materialize_fn: Keep = materialize,
    ) -> DataFrame:
        """Return ``path, depth, modified_at, size_bytes, sink_log`` for the window's files, deduplicated by path."""
        if self.scheme.is_table:
            patterns, may_overlap = self.scheme.pattern_table(at), True
        else:
            patterns = self.scheme.patterns(at)
            may_overlap = globs.may_overlap(
                [
                    expanded.split("/")
                    for pattern in patterns
                    for expanded in templates.expand_braces(pattern)
                ]
            )
        recursive = self.options.flag("recursiveFileLookup")
        name_filter = self.options.text("pathGlobFilter")
        files_df = list_patterns(
            spark,
            patterns,
            Folder(spark, self.root).uri,
            recursive,
            name_filter,
            materialize_fn,
        ).drop("pattern")
        if not may_overlap:
            return files_df
        return files_df.groupBy("path").agg(
            *(F.min(name).alias(name) for name in files_df.columns[1:])
        )

    def _batch_loader(
        self,
        spark: SparkSession,
        load_paths: list[str],
        options: Mapping[str, str],
        must_exist: bool = False,
    ) -> Loader:
        def load(file_format: str, schema: StructType | None) -> DataFrame:
            try:
                if load_paths:
                    tune_session(spark)
                    df = spark.read.load(
                        load_paths,
                        file_format,
                        schema,
                        **self.options.for_reader() | dict(options),
                    )
                    return df.select("*", _file_info())
            except AnalysisException as error:
                if must_exist or error.getCondition() not in _NO_FILES_ERRORS:
                    raise
            return empty_frame(
                spark, StructType([*(schema or ()), *as_schema(_FILE_INFO)])
            )

        return load

    def _inferred(
        self, spark: SparkSession, load_paths: list[str], hints: str | None
    ) -> StructType:
        hint_schema = as_schema(hints) if hints else StructType()
        excluded = {"_file", *map(str.lower, hint_schema.names)} | (
            {"_corrupt_record"} if self._strict_json else set()
        )
        load = self._batch_loader(spark, load_paths, {})
        inferred = (
            self._inferred_by_line(spark, load)
            if self._is_read_by_line
            else load(self.format, None).schema
        )
        return StructType(
            [
                *(column for column in inferred if column.name.lower() not in excluded),
                *hint_schema,
            ]
        )

    def _inferred_by_line(self, spark: SparkSession, load: Loader) -> StructType:
        """Run Spark's schema inference on the files' lines.

        Inferring directly from the files would re-plan every file for each name with special characters.
        """
        df = load("text", as_schema(f"_{_LINE_SCHEMA}"))
        string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
        lines = getattr(df.select(F.col("_line").alias("value"))._jdf, "as")(
            string_encoder
        )
        parse = getattr(
            spark.read.options(**self.options.for_reader())._jreader,
            self.format.lower(),
        )
        data_schema = DataFrame(parse(lines), spark).schema
        partition_schema = df.drop("_line").schema
        partition_names = set(map(str.lower, partition_schema.names))
        return StructType(
            [
                *(
                    col
                    for col in data_schema
                    if col.name.lower() not in partition_names
                ),
                *partition_schema,
            ]
        )

    @property
    def _is_read_by_line(self) -> bool:
        encoding = self.options.text("encoding", self.options.text("charset", "UTF-8"))
        needs_file_reader = self.options.flag("multiLine") or self.options.text(
            "singleVariantColumn"
        )
        return (
            self.format.lower() in ("json", "csv")
            and encoding.upper() == "UTF-8"
            and not needs_file_reader
        )

    @property
    def _strict_json(self) -> bool:
        is_line_delimited = self.options.flag(
            ONE_OBJECT_PER_LINE
        ) and not self.options.text(RECORDS_FIELD)
        return self.format.lower() == "json" and is_line_delimited

    def _decode(
        self, root: str, schema: StructType, load: Loader, listed: bool = True
    ) -> DataFrame:
        """Scan and parse the files, adding the file metadata columns if enabled."""
        if records_field := self.options.text(RECORDS_FIELD):
            # Read elements as strings first, so that one schema mismatch cannot invalidate the whole document.
            df = load(self.format, as_schema(f"{quoted(records_field)} array<string>"))
            df = df.select(
                F.posexplode(quoted(records_field)).alias("_place", "line"), "_file"
            )
        else:
            df = (
                load("text", as_schema(_LINE_SCHEMA))
                if self._strict_json
                else load(self.format, schema)
            )
        if listed:
            df = df.filter(self.admits(F.col("_file.uri"), skip=root.count("/") + 1))
        file_metadata, reserved_names = {}, set()
        if self.file_columns:
            path = relative_path(F.col("_file.uri"), root)
            file_metadata = {
                "path": path,
                "modified_at": F.col("_file.modified_at"),
                **self.scheme.columns(path),
            }
            if self.options.flag(WITH_FILE_OFFSET):
                file_metadata["file_offset"] = F.col("_file.offset")
            if records_field:
                file_metadata["record_no"] = F.col("_place") + 1
            reserved_names = {*file_metadata, *_JOB_COLUMNS}
        file_columns = [value.alias(name) for name, value in file_metadata.items()]

        def get_output_name(name: str) -> str:
            return f"record_{name}" if name.lower() in reserved_names else name

        if not (self._strict_json or records_field):
            names = [name for name in df.columns if name != "_file"]
            return df.select(*map(quoted, names), *file_columns).toDF(
                *map(get_output_name, names), *file_metadata
            )
        lines_df = (
            df if records_field else df.filter(~records.is_blank(F.col("line")))
        ).select("line", *file_columns)
        parsed_df = records.with_json_record(lines_df, schema, self.options)
        if self.options.text("mode", "").upper() == "DROPMALFORMED":
            parsed_df = parsed_df.filter(F.col("record").isNotNull())
        fields = records.json_columns(F.col("record"), schema)
        return parsed_df.select(*fields, *file_metadata).toDF(
            *map(get_output_name, schema.names), *file_metadata
        )


def dated_files(
    template: str,
    format: str,
    schema: StructType | str | None = None,
    days: int = DEFAULT_DAYS,
    time_zone: str = DEFAULT_TIME_ZONE,
    *,
    root: str | None = None,
    options: Mapping[str, object] | None = None,
    file_columns: bool = True,
) -> FileSource:
    """Create a source for the last ``days`` days of a path template such as ``s3a://bucket/logs/{YYYY}/{MM}/{DD}``.

    The template is relative to ``root`` if one is given. Otherwise its literal folder prefix is used as
    the root.
    """
    templates.validate_template(template)
    if root is None:
        prefix = templates.literal_prefix_folder(template)
        root = prefix or ("/" if template.startswith("/") else ".")
        template = template[len(prefix) :].lstrip("/")
    return FileSource(
        root,
        DayWindow(template, days, time_zone),
        format,
        schema,
        options or {},
        file_columns,
    )


def _literal(root: str, paths: Sequence[str]) -> list[str]:
    uris = (f"{root}/{path}" for path in paths)
    return [uri if templates.is_literal(uri) else templates.escape(uri) for uri in uris]


def _file_info() -> Column:
    fields = {
        "uri": "file_path",
        "modified_at": "file_modification_time",
        "offset": "file_block_start",
    }
    return F.struct(
        *(F.col(f"_metadata.{field}").alias(name) for name, field in fields.items())
    ).alias("_file")
