"""Path schemes that determine which glob patterns to list at a given time."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytide.clock import DateOrDatetime, date_in_timezone, to_timezone, parse_zone
from daytide.functions.paths import listed_path_date, path_date, path_hour
from daytide.plans import templates

DEFAULT_DAYS = 2
DEFAULT_TIME_ZONE = "UTC"


class PathScheme:
    """Base class for path schemes. Subclass it or pass a function to :class:`CustomPaths`."""

    is_table = False
    """Whether patterns are provided as a DataFrame because they may not fit on one machine."""

    def patterns(self, at: DateOrDatetime) -> list[str]:
        """Return the glob patterns to list at time ``at``, relative to the source root."""
        raise NotImplementedError

    def pattern_table(self, at: DateOrDatetime) -> DataFrame:
        """Return the patterns as a DataFrame with a ``pattern`` column. Requires ``is_table``."""
        raise NotImplementedError

    def position(self, at: DateOrDatetime) -> object:
        """Return a value that changes whenever the window moves."""
        return None if self.is_table else self.patterns(at)

    def folder(self) -> str:
        """Return the deepest folder known to contain every matching path, or an empty string for the root."""
        return ""

    def covers(self, path: Column) -> Column:
        """Return a predicate that is false for paths the scheme can never list."""
        return F.lit(True)

    def day_of(self, path: Column) -> Column:
        """Return the date a path is listed for, or null if it is ambiguous or missing."""
        return F.lit(None).cast("date")

    def first_day(self, at: DateOrDatetime) -> date:
        """Return a lower bound on :meth:`day_of` for the paths listed at time ``at``."""
        return date.min

    def columns(self, path: Column) -> dict[str, Column]:
        """Return the metadata columns derived from a file's path."""
        return {}

    def span(self) -> timedelta:
        """Return the lookback duration, or zero if unknown."""
        return timedelta(0)

    def depth(self) -> int | None:
        """Return the number of path segments if it is constant across patterns and over time."""
        return None


@dataclass(frozen=True)
class DatedScheme(PathScheme):
    """A scheme whose patterns are rendered from a single date template."""

    template: str

    def columns(self, path: Column) -> dict[str, Column]:
        return {"path_date": listed_path_date(path, self.template)}

    def depth(self) -> int | None:
        return templates.common_depth([self.template])

    def folder(self) -> str:
        return templates.literal_prefix_folder(self.template)

    def covers(self, path: Column) -> Column:
        return path_date(path, self._any_hour, descend=True).isNotNull()

    def day_of(self, path: Column) -> Column:
        has_fixed_positions = len(templates.token_positions(self._any_hour)) == len(
            templates.DATE_TOKENS
        )
        return (
            listed_path_date(path, self._any_hour)
            if has_fixed_positions
            else super().day_of(path)
        )

    @property
    def _any_hour(self) -> str:
        return self.template.replace("{HH}", "??")


@dataclass(frozen=True)
class DayWindow(DatedScheme):
    """A sliding window of ``days`` calendar days, ending on the current date in the producer's time zone."""

    days: int = DEFAULT_DAYS
    time_zone: str = DEFAULT_TIME_ZONE

    def __post_init__(self) -> None:
        templates.validate_template(self.template)
        check_positive("days", self.days)
        parse_zone(self.time_zone)

    def dates(self, at: DateOrDatetime) -> list[date]:
        """Return the dates in the window, oldest first."""
        end_ordinal = date_in_timezone(at, self.time_zone).toordinal()
        return [
            date.fromordinal(ordinal)
            for ordinal in range(max(end_ordinal - self.days, 0) + 1, end_ordinal + 1)
        ]

    def patterns(self, at: DateOrDatetime) -> list[str]:
        return [templates.render(self.template, day) for day in self.dates(at)]

    def first_day(self, at: DateOrDatetime) -> date:
        return self.dates(at)[0]

    def span(self) -> timedelta:
        return timedelta(days=min(self.days, date.max.toordinal()))


@dataclass(frozen=True)
class ExplicitDays(DatedScheme):
    """A template rendered for a fixed set of dates, independent of the current time."""

    days: tuple[date, ...]

    def patterns(self, at: DateOrDatetime) -> list[str]:
        return [templates.render(self.template, day) for day in self.days]


@dataclass(frozen=True)
class HourWindow(DatedScheme):
    """A sliding window of ``hours`` hours, ending with the current hour. The template must also contain ``{HH}``."""

    hours: int = 24
    time_zone: str = DEFAULT_TIME_ZONE

    def __post_init__(self) -> None:
        templates.validate_template(self.template, templates.HOUR_TOKENS)
        check_positive("hours", self.hours)
        parse_zone(self.time_zone)

    def patterns(self, at: datetime) -> list[str]:
        now = to_timezone(at, "UTC")
        hours = (
            now - timedelta(hours=offset) for offset in reversed(range(self.hours))
        )
        rendered = (
            templates.render(self.template, to_timezone(hour, self.time_zone))
            for hour in hours
        )
        return list(dict.fromkeys(rendered))

    def columns(self, path: Column) -> dict[str, Column]:
        zone = str(parse_zone(self.time_zone))
        return {"path_hour": F.to_utc_timestamp(path_hour(path, self.template), zone)}

    def first_day(self, at: datetime) -> date:
        return date_in_timezone(to_timezone(at, "UTC") - self.span(), self.time_zone)

    def span(self) -> timedelta:
        return timedelta(hours=self.hours)


@dataclass(frozen=True)
class CustomPaths(PathScheme):
    """A scheme backed by a function that maps a timestamp to patterns. The function is called before each run."""

    provider: Callable[[datetime], Iterable[str]]

    def patterns(self, at: datetime) -> list[str]:
        return sorted(set(self.provider(at)))


@dataclass(frozen=True)
class FixedPaths(PathScheme):
    """A scheme with a static list of patterns."""

    listed: tuple[str, ...] = ()

    def patterns(self, at: DateOrDatetime) -> list[str]:
        return list(self.listed)

    def depth(self) -> int | None:
        return templates.common_depth(self.listed)


@dataclass(frozen=True)
class TablePaths(PathScheme):
    """A scheme backed by a function that maps a timestamp to a DataFrame with a ``pattern`` column.

    The DataFrame can be any size because jobs distribute the listing through Spark.
    """

    provider: Callable[[datetime], DataFrame]
    is_table = True

    def pattern_table(self, at: datetime) -> DataFrame:
        return (
            self.provider(at)
            .select("pattern")
            .filter(F.col("pattern") != "")
            .distinct()
        )

    def patterns(self, at: datetime) -> list[str]:
        return sorted(self.pattern_table(at).toArrow()["pattern"].to_pylist())


def rule_paths(load_rules: Callable[[], DataFrame]) -> TablePaths:
    """Build a scheme from a control table of ``pattern, active_from, active_to``. Null bounds are open-ended.

    ``load_rules`` is called on every evaluation, so edits to the table take effect without a restart.
    """

    def get_active_rules(at: datetime) -> DataFrame:
        now = F.lit(at.astimezone(UTC))
        started = F.coalesce("active_from", now) <= now
        not_expired = F.isnull("active_to") | (now < F.col("active_to"))
        return load_rules().filter(started & not_expired)

    return TablePaths(get_active_rules)


def check_positive(name: str, value: object) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {value!r}.")
