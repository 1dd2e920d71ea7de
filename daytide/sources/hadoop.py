"""Hadoop FileSystem calls as column expressions, so that executors can access every store that the session can.

Spark's readers skip empty and hidden files and collect their listings on the driver, and a Python task has
neither the session's mount table nor its credentials. These columns call Hadoop inside the executor's JVM. They
are built from the Catalyst invocation expressions that Spark's encoders use, so no extra JAR is required.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_EXPRESSIONS = "org.apache.spark.sql.catalyst.expressions"
_STRING = "java.lang.String"
_FILE = "java.io.File"
_CONFIGURATION = "org.apache.hadoop.conf.Configuration"
_SHARED_CONFIGURATION = "org.apache.spark.util.SerializableConfiguration"
_PATH, _STATUS, _FILE_SYSTEM, _CHECKSUMMED, _FILE_UTIL = (
    f"org.apache.hadoop.fs.{name}"
    for name in ("Path", "FileStatus", "FileSystem", "ChecksumFileSystem", "FileUtil")
)


def get_store_calls(spark: SparkSession, uri: str) -> StoreCalls:
    """Return the cached :class:`StoreCalls` for a qualified ``uri``. Like Hadoop, this reads a store's config once."""
    return _create_store_calls(spark, store_address(uri))


def store_address(uri: str) -> str:
    """Return the scheme and authority of a qualified ``uri``, which identify its store."""
    return re.match(r"[^:]+:(?://[^/]*)?", uri).group()


@lru_cache(maxsize=16)
def _create_store_calls(spark: SparkSession, address: str) -> StoreCalls:
    return StoreCalls(spark, address)


class StoreCalls:
    """Column expressions for file system operations on one store.

    Each operates on the literal, unescaped URI in the row's ``uri`` column. Some also use the ``target`` column.
    """

    def __init__(self, spark: SparkSession, address: str) -> None:
        self._jvm = spark._jvm
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        broadcast = getattr(self._jvm, _SHARED_CONFIGURATION).broadcast(
            spark._jsc.sc(), hadoop_conf
        )
        broadcast = self._expression("Literal").fromObject(
            broadcast, self._type("org.apache.spark.broadcast.Broadcast")
        )
        self._settings = self._call(
            self._call(broadcast, "value", _SHARED_CONFIGURATION),
            "value",
            _CONFIGURATION,
        )
        fs = getattr(self._jvm, _PATH)(f"{address}/").getFileSystem(hadoop_conf)
        self._is_checksummed = self._class(_CHECKSUMMED).isInstance(fs)
        self._is_local = address.startswith("file:")
        self._path, self._target = self._path_in("uri"), self._path_in("target")
        self._store = self._store_of(self._path)
        self._copies: dict[StoreCalls, Column] = {}

    @cached_property
    def exists(self) -> Column:
        return self._column(self._call(self._store, "exists", "boolean", self._path))

    @cached_property
    def target_exists(self) -> Column:
        return self._column(self._call(self._store, "exists", "boolean", self._target))

    @cached_property
    def entries(self) -> Column:
        """List ``uri, is_folder, modified_ms, size_bytes`` for a folder's entries or one file. The path must exist."""
        status = self._expression("objects.LambdaVariable")(
            "status", self._type(_STATUS), False, 1
        )
        uri = self._call(self._call(status, "getPath", _PATH), "toString", _STRING)
        fields = {
            "uri": self._static(
                "org.apache.spark.unsafe.types.UTF8String", "fromString", "string", uri
            ),
            "is_folder": self._call(status, "isDirectory", "boolean"),
            "modified_ms": self._call(status, "getModificationTime", "long"),
            "size_bytes": self._call(status, "getLen", "long"),
        }
        struct_args = (
            arg
            for name, value in fields.items()
            for arg in (self._literal(name, "string"), value)
        )
        entry = self._expression("CreateNamedStruct")(self._list(*struct_args))
        statuses = self._call(self._store, "listStatus", f"[L{_STATUS};", self._path)
        return self._column(
            self._expression("objects.MapObjects")(
                status, entry, statuses, self._none()
            )
        )

    @cached_property
    def content(self) -> Column:
        """Read the entire file as bytes."""
        return self._column(
            self._call(self._opened(self._path), "readAllBytes", "binary")
        )

    @cached_property
    def line_count(self) -> Column:
        """Count the lines in a file of any size, using the same line terminators as Spark's text reader."""
        reader = self._new("java.io.InputStreamReader", self._opened(self._path))
        lines = self._call(
            self._new("java.io.BufferedReader", reader),
            "lines",
            "java.util.stream.Stream",
        )
        return self._column(self._call(lines, "count", "long"))

    @cached_property
    def equals_target(self) -> Column:
        """Check whether the file and ``target`` have the same SHA-256 digest. Supports files of any size."""
        source_digest, target_digest = (
            self._column(
                self._static(
                    "org.apache.commons.codec.digest.DigestUtils",
                    "sha256",
                    "binary",
                    stream,
                )
            )
            for stream in map(self._opened, (self._path, self._target))
        )
        return source_digest == target_digest

    @cached_property
    def deleted(self) -> Column:
        """Delete one file, never a non-empty folder, and return whether the delete succeeded."""
        return self._column(
            self._call(
                self._store,
                "delete",
                "boolean",
                self._path,
                self._literal(False, "boolean"),
            )
        )

    @cached_property
    def moved(self) -> Column:
        """Rename a file to ``target`` on the same store, and return whether the rename succeeded."""
        mkdirs = self._call(
            self._store,
            "mkdirs",
            "boolean",
            self._call(self._target, "getParent", _PATH),
        )
        return self._column(mkdirs) & self._column(
            self._call(self._store, "rename", "boolean", self._path, self._target)
        )

    def copied_to(self, target_store: StoreCalls) -> Column:
        """Return a column that copies a file to ``target`` on ``target_store`` and evaluates to true."""
        if target_store not in self._copies and target_store._is_local:
            self._copies[target_store] = self._copied_to_disk()
        elif target_store not in self._copies:
            delete_source = self._literal(False, "boolean")
            overwrite = self._literal(True, "boolean")
            path_args = (
                self._store,
                self._path,
                target_store._store_of(self._target),
                self._target,
            )
            copy = self._static(
                _FILE_UTIL,
                "copy",
                "boolean",
                *path_args,
                delete_source,
                overwrite,
                self._settings,
            )
            self._copies[target_store] = self._column(copy)
        return self._copies[target_store]

    def _copied_to_disk(self) -> Column:
        """Copy a file to a local ``target`` through ``java.io.File``.

        Without its native library, Hadoop spawns a process to set permissions on each local file that it creates.
        """
        target = self._new(
            _FILE,
            self._call(
                self._call(self._target, "toUri", "java.net.URI"), "getPath", _STRING
            ),
        )
        mkdirs = self._call(
            self._call(target, "getParentFile", _FILE), "mkdirs", "boolean"
        )
        args = (
            self._store,
            self._path,
            target,
            self._literal(False, "boolean"),
            self._settings,
        )
        return F.greatest(
            self._column(mkdirs),
            self._column(self._static(_FILE_UTIL, "copy", "boolean", *args)),
        )

    def _opened(self, path: JavaObject) -> JavaObject:
        """Return an expression for an input stream that closes automatically at EOF."""
        stream = self._call(self._store, "open", "java.io.InputStream", path)
        return self._new("org.apache.commons.io.input.AutoCloseInputStream", stream)

    def _path_in(self, column: str) -> JavaObject:
        attribute = getattr(
            self._jvm, "org.apache.spark.sql.catalyst.analysis.UnresolvedAttribute"
        ).quoted(column)
        return self._new(_PATH, self._call(attribute, "toString", _STRING))

    def _store_of(self, path: JavaObject) -> JavaObject:
        if not self._is_checksummed:
            return self._call(path, "getFileSystem", _FILE_SYSTEM, self._settings)
        # Use the raw file system: ChecksumFileSystem (local disk) writes .crc files and hides any file named like one.
        fs = self._call(path, "getFileSystem", _CHECKSUMMED, self._settings)
        return self._call(fs, "getRawFileSystem", _FILE_SYSTEM)

    # Calls are marked nullable and nondeterministic, so that the optimizer neither duplicates nor reorders them.
    def _call(
        self, target: JavaObject, method: str, return_type: str, *args: JavaObject
    ) -> JavaObject:
        invoke = self._expression("objects.Invoke")
        return invoke(
            target,
            method,
            self._type(return_type),
            self._list(*args),
            self._list(),
            True,
            True,
            False,
        )

    def _static(
        self, class_name: str, method: str, return_type: str, *args: JavaObject
    ) -> JavaObject:
        signature = (
            self._class(class_name),
            self._type(return_type),
            method,
            self._list(*args),
            self._list(),
        )
        return self._expression("objects.StaticInvoke")(
            *signature, True, True, False, self._none()
        )

    def _new(self, class_name: str, *args: JavaObject) -> JavaObject:
        new = self._expression("objects.NewInstance")
        return new(
            self._class(class_name),
            self._list(*args),
            self._list(),
            True,
            self._type(class_name),
            self._none(),
        )

    def _literal(self, value: object, data_type: str) -> JavaObject:
        return self._expression("Literal").create(value, self._type(data_type))

    def _type(self, name: str) -> JavaObject:
        """Return the Catalyst data type for a fully qualified Java class name or a SQL type name."""
        if "." in name:
            return getattr(self._jvm, "org.apache.spark.sql.types.ObjectType")(
                self._class(name)
            )
        return getattr(self._jvm, "org.apache.spark.sql.types.DataType").fromJson(
            f'"{name}"'
        )

    def _class(self, name: str) -> JavaObject:
        return getattr(self._jvm, "java.lang.Class").forName(name)

    def _expression(self, name: str) -> JavaObject:
        return getattr(self._jvm, f"{_EXPRESSIONS}.{name}")

    def _list(self, *items: JavaObject) -> JavaObject:
        return self._jvm.PythonUtils.toSeq(list(items))

    def _none(self) -> JavaObject:
        return getattr(self._jvm, "scala.Option").empty()

    def _column(self, expression: JavaObject) -> Column:
        return Column(
            getattr(self._jvm, "org.apache.spark.sql.classic.ExpressionUtils").column(
                expression
            )
        )
