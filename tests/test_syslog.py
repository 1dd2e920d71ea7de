"""Tests for parsing raw syslog text into typed records. The log lines are synthetic."""

import pytest

from daytide import dated_files, utc
from daytide.session import settings
from daytide.streaming.syslog import syslog_job
from tests.compare import to_tuples
from tests.stores import PATH_TEMPLATE

LINES = [
    "  indented at the start",
    "\tand continued",
    "2024-03-01T10:15:00Z web1 sshd[42]: failed: [x] ",
    "",
    "   ",
    "  at line 1",
    "\tat line 2",
    "2024-02-30T10:15:00Z web1 sshd[42]: no such day",
    "2024-03-01T10:15:00Z web1  sshd[42]: two spaces",
    "2024-03-01T10:15:00Z web1 sshd[1234567890]: ten digits",
    "2024-03-01T10:15:00Z é cron[7]: ",
]
TIME = utc("2024-03-01 10:15")
UNPARSED = (None, None, None, None)
EXPECTED_RECORDS = [
    (1, 2, *UNPARSED, "  indented at the start\n\tand continued"),
    (2, 3, TIME, "web1", "sshd", 42, "failed: [x] \n  at line 1\n\tat line 2"),
    (3, 1, *UNPARSED, LINES[7]),
    (4, 1, *UNPARSED, LINES[8]),
    (5, 1, *UNPARSED, LINES[9]),
    (6, 1, TIME, "é", "cron", 7, ""),
]


@pytest.mark.parametrize("split_bytes", [20, 1 << 20])
def test_multiline_records_are_preserved_across_file_splits(
    spark, landing, far_session_zone, split_bytes
):
    for file_name in ("a", "b"):
        landing.put(
            f"logs/t/2024/03/01/{file_name}", "".join(f"{line}\n" for line in LINES)
        )
    source = dated_files(PATH_TEMPLATE, "text", "line string", root=landing.root)
    job = syslog_job(spark, source, landing.output, landing.checkpoint, landing.clock)
    with settings(
        spark, {}, required={"spark.sql.files.maxPartitionBytes": split_bytes}
    ):
        job.run()
    actual = to_tuples(
        job.output().orderBy("path", "record_no").drop("path", "batch_id")
    )
    assert actual == EXPECTED_RECORDS * 2
