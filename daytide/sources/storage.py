"""File system access.

:class:`Folder` manages a job's few small metadata files through the Hadoop API, as Spark does. Work
that scales with the number of files runs in tasks, either through :mod:`.hadoop` or, when Python
needs the raw bytes of a very large file, through :func:`open_store`.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import time
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytide.plans.templates import escape
from daytide.session import empty_frame, shared_folder

RECORDS_PER_PAGE = 1_000


class Folder:
    """A folder on any file system that the session can access. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def warn_of_unreadable_names(self) -> None:
        """Warn if local file names are not decoded as UTF-8: in an ASCII locale, the JVM skips non-ASCII names."""
        encoding = getattr(self._jvm, "java.lang.System").getProperty(
            "sun.jnu.encoding"
        )
        if self.uri.startswith("file:") and encoding.upper() != "UTF-8":
            warnings.warn(
                f"The JVM reads file names as {encoding}; start it with LC_ALL=C.UTF-8."
            )

    def _at(self, name: str):
        return self._path_type(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        statuses = self._fs.listStatus(self._at(subfolder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to fetch them in one Py4J call instead of one per entry.
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined.split("\0") if path)
        return sorted(name for name in names if not name.startswith("."))

    def folders_matching(self, glob: str) -> list[str]:
        """Return the subfolders matching an absolute glob, as paths relative to this folder."""
        matches = self._fs.globStatus(self._path_type(glob)) or ()
        folder_paths = (
            status.getPath().toString() for status in matches if status.isDirectory()
        )
        return [path[len(self.uri) + 1 :] for path in folder_paths]

    def read(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Create a file atomically, so readers never see a partial write."""
        folder, _, basename = name.rpartition("/")
        temp_name = f"{folder}/.{basename}.{uuid.uuid4().hex}" if text else name
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if temp_name != name and not self._fs.rename(
            self._at(temp_name), self._at(name)
        ):
            raise OSError(f"Could not publish {self.uri}/{name}.")

    def claim(self, name: str, text: str) -> bool:
        """Create a file if it is absent, and return whether it was created. Only one concurrent writer succeeds.

        Hadoop's rename fails if the target exists, except on the local file system, where a hard link is used instead.
        """
        if not self.uri.startswith("file:"):
            if self.exists(name):
                return False
            try:
                self.create(name, text)
            except (OSError, Py4JJavaError):
                if not self.exists(name):
                    raise
            return self.read(name) == text
        target = f"{open_store(self.uri)[1]}/{name}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with tempfile.NamedTemporaryFile(
            "w", prefix=".", dir=os.path.dirname(target), encoding="utf-8"
        ) as temp_file:
            temp_file.write(text)
            temp_file.flush()
            os.chmod(temp_file.name, 0o644)
            try:
                os.link(temp_file.name, target)
            except FileExistsError:
                return False
        return True

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def modified_ms(self, name: str) -> int:
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def latest(self, subfolder: str) -> dict | None:
        """Return the latest document written by :meth:`publish`, if any."""
        journal = Journal(self, subfolder)
        return journal.get(journal.last())

    def publish(self, subfolder: str, document: dict) -> None:
        """Write the next version of a small JSON document."""
        journal = Journal(self, subfolder)
        while not journal.add(journal.last() + 1, document):
            continue


class Journal:
    """An append-only log of numbered JSON records, split into pages so that finding the latest stays cheap."""

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder, self._name = folder, name

    def _page(self, page: int) -> str:
        return f"{self._name}/page-{page:07d}" if page else self._name

    def _file(self, record_id: int) -> str:
        return f"{self._page(record_id // RECORDS_PER_PAGE)}/{record_id:010d}.json"

    def _pages(self, names: list[str]) -> list[int]:
        return [
            0,
            *(
                int(name.removeprefix("page-"))
                for name in names
                if name.startswith("page-")
            ),
        ]

    def last(self) -> int:
        """Return the highest record ID, or -1 if the journal is empty."""
        root_names = self._folder.names(self._name)
        for page in reversed(self._pages(root_names)):
            names = self._folder.names(self._page(page)) if page else root_names
            if record_ids := [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]:
                return record_ids[-1]
        return -1

    def __contains__(self, record_id: int) -> bool:
        return record_id >= 0 and self._folder.exists(self._file(record_id))

    def get(self, record_id: int) -> dict | None:
        return (
            json.loads(self._folder.read(self._file(record_id)))
            if record_id in self
            else None
        )

    def add(self, record_id: int, record: dict) -> bool:
        """Write a record unless its ID already exists, and return whether it was written."""
        return self._folder.claim(self._file(record_id), json.dumps(record))

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str,
        first: int = 0,
        last: int | None = None,
    ) -> DataFrame:
        """Read all records in the pages that cover the IDs from ``first`` to ``last``."""
        pages = [
            self._page(page)
            for page in self._pages(self._folder.names(self._name))
            if first // RECORDS_PER_PAGE <= page
            and (last is None or page * RECORDS_PER_PAGE <= last)
        ]
        nonempty_pages = (
            page
            for page in pages
            if any(name.endswith(".json") for name in self._folder.names(page))
        )
        globs = [
            escape(f"{self._folder.uri}/{page}") + "/*.json" for page in nonempty_pages
        ]
        return (
            spark.read.schema(schema).json(globs)
            if globs
            else empty_frame(spark, schema)
        )


class Scratch(Folder):
    """A temporary folder, by default under the shared folder. A ``with`` block deletes it recursively on exit."""

    def __init__(
        self, spark: SparkSession, inside: str | None = None, name: str | None = None
    ) -> None:
        super().__init__(
            spark,
            f"{inside or shared_folder(spark)}/{name or f'scratch-{uuid.uuid4().hex}'}",
        )
        if name and self.exists():
            raise FileExistsError(
                f"{self.uri} was not made here, so it cannot be a scratch folder."
            )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self, name: str = "") -> None:
        self._fs.delete(self._at(name), True)

    def move(self, name: str, target: str) -> None:
        if not (
            self._fs.mkdirs(self._at(target).getParent())
            and self._fs.rename(self._at(name), self._at(target))
        ):
            raise OSError(f"Could not publish {self.uri}/{target}.")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result as Parquet. It stays readable until the folder is removed."""
        df.write.parquet(table_path := f"{self.uri}/{new_attempt_id()}")
        return df.sparkSession.read.schema(df.schema).parquet(escape(table_path))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared folder, and delete it recursively on exit."""
    with Scratch(spark) as folder:
        folder._fs.mkdirs(folder._at(""))
        yield folder.uri


def new_attempt_id() -> str:
    """Generate an ID for a write attempt. IDs sort chronologically."""
    return f"t{time.time_ns():020d}{uuid.uuid4().hex[:4]}"


def open_store(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified folder URI to an Arrow file system and path, for use inside tasks."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), re.sub("^file:/*", "/", uri).rstrip("/")
    filesystem, base_path = arrow_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem, base_path.rstrip("/")
