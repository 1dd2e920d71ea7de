"""Reader options. They use Spark's names and are passed through, but are validated before a job starts."""

from __future__ import annotations

import re
import warnings
from collections.abc import Mapping
from datetime import timedelta

NO_AGE_LIMIT = "3650000d"
"""A ``maxFileAge`` large enough that files never expire and seen paths are never evicted."""

ONE_OBJECT_PER_LINE = "oneObjectPerLine"
"""Custom JSON option: produce exactly one row per non-blank line, and require a time zone in timestamps."""

READ_ODD_NAMES = "readOddNames"
"""Custom streaming option, enabled by default. When disabled, files with glob metacharacters in their names are
never read, and each trigger lists the window once instead of twice. It cannot change for an existing checkpoint."""

WITH_FILE_OFFSET = "withFileOffset"
"""Custom option: add a ``file_offset`` column with the start offset of the file split each row was read from."""

RECORDS_FIELD = "recordsField"
"""Custom JSON option: parse each file as one document and read its records from the array field with this name."""

CLEANUP_MODES = ("off", "delete", "archive")

# Spark's defaults for the maximum file age and the number of unread files cached between listings.
_DEFAULT_AGE = "7d"
_DEFAULT_CACHED_FILES = 10_000
_FILE_SELECTION_OPTIONS = (
    "maxfilespertrigger",
    "maxbytespertrigger",
    "latestfirst",
    "filenameonly",
    "pathglobfilter",
)
_SECONDS_PER_UNIT = {
    "us": 1e-6,
    "ms": 1e-3,
    "": 1e-3,
    "s": 1,
    "m": 60,
    "min": 60,
    "h": 3_600,
    "d": 86_400,
}


class ReaderOptions(dict):
    """Options normalized as in Spark, with case-insensitive keys and string values."""

    def __init__(self, options: Mapping[str, object]) -> None:
        super().__init__(
            (key.lower(), str(value).lower() if isinstance(value, bool) else str(value))
            for key, value in options.items()
            if value is not None
        )

    def text(self, key: str, default: str | None = None) -> str | None:
        return self.get(key.lower(), default)

    def flag(self, key: str, default: bool = False) -> bool:
        return self.text(key, str(default)).lower() == "true"

    @property
    def cleanup(self) -> str:
        return self.text("cleanSource", "off").lower()

    @property
    def max_age(self) -> timedelta:
        raw_value = self.text("maxFileAge", _DEFAULT_AGE)
        match = re.fullmatch(r"(\d+)([a-z]*)", raw_value.strip().lower())
        if not match or match[2] not in _SECONDS_PER_UNIT:
            raise ValueError(
                f"maxFileAge must be a duration such as 7d or 12h, not {raw_value!r}."
            )
        return timedelta(seconds=int(match[1]) * _SECONDS_PER_UNIT[match[2]])

    @property
    def max_files(self) -> int | None:
        return int(self.text("maxFilesPerTrigger", "0")) or None

    @property
    def max_bytes(self) -> int | None:
        return int(self.text("maxBytesPerTrigger", "0")) or None

    @property
    def is_capped(self) -> bool:
        return bool(self.max_files or self.max_bytes)

    @property
    def age_limit(self) -> timedelta | None:
        """The effective age limit. A rate-limited ``latestFirst`` stream has none, or it would skip its backlog."""
        is_unlimited = self.text("maxFileAge") == NO_AGE_LIMIT or (
            self.flag("latestFirst") and self.is_capped
        )
        return None if is_unlimited else self.max_age

    @property
    def selects_files(self) -> bool:
        """Whether the caller set options that defer, prioritize or skip files."""
        has_age_limit = self.text("maxFileAge", NO_AGE_LIMIT) != NO_AGE_LIMIT
        return self.is_capped or has_age_limit or self.flag("fileNameOnly")

    @property
    def needs_own_lookup(self) -> bool:
        """Whether Spark's source must list the directories itself, for source cleanup or partition discovery."""
        return self.cleanup != "off" or bool(self.text("basePath"))

    @property
    def name_filter(self) -> str:
        # Spark treats names like "_a=b" as partition directories; files with such names should still be hidden.
        return self.text("pathGlobFilter", "[!_]*")

    def check(self) -> None:
        for key in ("maxFilesPerTrigger", "maxBytesPerTrigger"):
            if not re.fullmatch(r"0*[1-9][0-9]*", self.text(key, "1")):
                raise ValueError(
                    f"{key} must be a whole number of at least 1, not {self.text(key)!r}."
                )
        if self.text("maxFilesPerTrigger") and self.text("maxBytesPerTrigger"):
            raise ValueError(
                "Cap a batch by maxFilesPerTrigger or by maxBytesPerTrigger, not both."
            )
        if self.cleanup not in CLEANUP_MODES:
            raise ValueError(f"cleanSource must be one of {', '.join(CLEANUP_MODES)}.")
        if self.cleanup == "archive" and not self.text("sourceArchiveDir"):
            raise ValueError("cleanSource=archive needs a sourceArchiveDir.")
        if not self.max_age:
            raise ValueError("maxFileAge must be longer than zero.")

    def warn_of_losses(self, window_duration: timedelta) -> None:
        """Warn about settings that can make a stream silently skip files."""
        if self.flag("fileNameOnly"):
            warnings.warn(
                "With fileNameOnly, a new file that reuses a name is never read: its data is lost."
            )
        if not self.flag(READ_ODD_NAMES, True):
            warnings.warn(
                "With readOddNames off, a file with a glob character in its name is never read."
            )
        if self.flag("latestFirst"):
            warnings.warn(
                "With latestFirst, new rows advance a watermark and the backlog may arrive too late."
            )
        elif window_duration > self.max_age:
            warnings.warn(
                "The window is longer than maxFileAge: old files that turn up later are skipped."
            )

    def for_reader(self) -> dict[str, str]:
        return {**self, "pathglobfilter": self.name_filter}

    def for_chosen_files(self) -> dict[str, str]:
        """Return all but the file selection options, since a stream over preselected files must read them all."""
        return {
            key: value
            for key, value in self.items()
            if key not in _FILE_SELECTION_OPTIONS
        }

    def for_stream(self) -> dict[str, str]:
        """Extend :meth:`for_reader` with a file cache sized in whole batches, so only the last batch can be partial."""
        batch_size = int(self.text("maxFilesPerTrigger", "1"))
        return {
            "maxcachedfiles": str(
                batch_size * max(1, _DEFAULT_CACHED_FILES // batch_size)
            ),
            **self.for_reader(),
        }
