"""Clock and time zone utilities. Jobs take an injectable clock so they can be rerun for any date."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta, timezone, tzinfo
from functools import cache
from zoneinfo import ZoneInfo, available_timezones

Clock = Callable[[], datetime]
DateOrDatetime = datetime | date

_OFFSET = re.compile(
    r"(?:UTC|GMT|UT)?([+-])(\d\d?)(?::?([0-5]\d))?(?::?([0-5]\d))?", re.ASCII
)
_MAX_OFFSET = timedelta(hours=18)


def utc_now() -> datetime:
    return datetime.now(UTC)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


@cache
def zone_names() -> frozenset[str]:
    return frozenset(available_timezones() - {"localtime"} | {"UTC"})


def parse_zone(name: str) -> tzinfo:
    """Parse a case-sensitive IANA time zone name or an offset such as ``+05:30``."""
    if name in ("UTC", "UT", "Z"):
        return UTC
    if name in zone_names():
        return ZoneInfo(name)
    if match := _OFFSET.fullmatch(name or ""):
        sign, hours, minutes, seconds = match.groups("0")
        offset = timedelta(hours=int(hours), minutes=int(minutes), seconds=int(seconds))
        if offset <= _MAX_OFFSET:
            return timezone(offset if sign == "+" else -offset)
    raise ValueError(
        f"Unknown time zone {name!r}; use a name like Europe/Berlin or +05:30."
    )


def to_timezone(at: datetime, time_zone: str) -> datetime:
    if at.tzinfo is None:
        raise ValueError(
            "The time needs a zone, or its date would depend on the machine."
        )
    return at.astimezone(parse_zone(time_zone))


def date_in_timezone(at: DateOrDatetime, time_zone: str) -> date:
    """Return the calendar date of ``at`` in ``time_zone``. A plain date is returned unchanged."""
    return to_timezone(at, time_zone).date() if isinstance(at, datetime) else at


class ManualClock:
    """A clock that returns a fixed, manually set time, for historical reruns and tests."""

    def __init__(self, at: datetime) -> None:
        self.at = at

    def __call__(self) -> datetime:
        return self.at
