"""The five landing zones of the security log store: the path template, format and schema of each log type."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from daytide.plans.windows import DEFAULT_DAYS
from daytide.sources.files import FileSource, dated_files
from daytide.sources.options import NO_AGE_LIMIT, ONE_OBJECT_PER_LINE

FLOW_FIELDS = ("start", "src_ip", "dst_ip", "dst_port", "bytes", "verdict", "note")
FLOW_DIALECT = {"sep": ";", "quote": '"', "escape": '"'}


@dataclass(frozen=True)
class Zone:
    """A top-level folder of the store. ``table`` names the catalog table that exposes its data."""

    name: str
    template: str
    format: str
    schema: str
    table: str
    options: Mapping[str, object] = field(default_factory=dict)

    def source(
        self, root: str, days: int = DEFAULT_DAYS, schema: str | None = None
    ) -> FileSource:
        """Return a file source for the zone's rolling window in the store at ``root``.

        These producers preserve the original modification time when they resend a file, so the
        ``maxFileAge`` limit is disabled.
        """
        options = {**self.options, "maxFileAge": NO_AGE_LIMIT}
        return dated_files(
            self.template,
            self.format,
            schema or self.schema,
            days,
            root=root,
            options=options,
        )


SIGNIN = Zone(
    "signin",
    "signin/*/{YYYY}/{MM}/{DD}",
    "parquet",
    "event_id long, event_time timestamp, account string, src_ip string, host string, from_host string, "
    "outcome string, latency_ms int, client struct<app: string, build: int>, factors array<string>, request string",
    "signin_rows",
)
AUDIT = Zone(
    "audit",
    "audit/*/{YYYY}/{MM}/{DD}",
    "json",
    "id long, time timestamp, actor struct<name: string, role: string>, action string, src_ip string, "
    "status int, tags array<string>, request string, detail string, region string",
    "audit_lines",
    {ONE_OBJECT_PER_LINE: True},
)
FLOWS = Zone(
    "flows",
    "flows/*/dt={YYYY}{MM}{DD}",
    "csv",
    "start long, src_ip string, dst_ip string, dst_port int, bytes long, verdict string, note string",
    "flow_lines",
    {**FLOW_DIALECT, "header": True},
)
SYSLOG = Zone(
    "syslog",
    "syslog/*/{YYYY}/sys-{YYYY}-{MM}-{DD}-*.log",
    "text",
    "line string",
    "syslog_lines",
)
ASSETS = Zone(
    "assets",
    "assets/{DD}-{MM}-{YYYY}",
    "parquet",
    "file_id long, row_no int, asset_id long, version long, changed_at timestamp, op string, host string, "
    "owner string, tier int",
    "asset_rows",
)
ZONES = (SIGNIN, AUDIT, FLOWS, SYSLOG, ASSETS)

PARTNER = Zone(
    "partner",
    "partner/*/{YYYY}/{MM}/{DD}",
    "parquet",
    "file_id long, row_no int, reading_id long, hour int, region string",
    "partner_rows",
)
"""Meter readings in a second store, whose producers use arbitrary folder names."""
