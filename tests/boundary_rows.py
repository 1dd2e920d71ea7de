"""Hand-computed expected report values for the boundary-case catalog in ``test_reports``."""

from datetime import date, timedelta

from daytide import utc

NOON = utc("2024-03-03 12:00")
MARCH_1 = utc("2024-03-01 00:00")
TICK = timedelta(microseconds=1)
WEEK = timedelta(days=7)
TEN_MINUTES = timedelta(minutes=10)
FEB_24, FEB_25, FEB_26, FEB_27, FEB_28, FEB_29 = (
    date(2024, 2, day) for day in range(24, 30)
)
MAR_1, MAR_2, MAR_3 = (date(2024, 3, day) for day in (1, 2, 3))

LOGGED = "signin/a/2024/03/03/logged"
WEEK_OLD = "signin/a/2024/03/03/a week old"
TOO_OLD = "signin/a/2024/03/03/too old"
NOT_YET = "signin/a/2024/03/03/not yet"
AT_EXPIRY = "signin/a/2024/02/28/at expiry"
REWRITTEN = "signin/a/2024/02/28/rewritten[1]"
DONE = "signin/a/2024/02/27/done"
SHARED = "signin/b/2024/03/02/shared"
COMMITTED = "assets/01-03-2024/committed"
ORPHAN = "assets/01-03-2024/orphan"
FLOWS = "flows/a/dt=20240301/f"
FIRST_COPIES = [f"audit/a/2024/03/01/copy{n}" for n in (0, 2, 4)]
SECOND_COPIES = [f"audit/a/2024/03/02/copy{n}" for n in (1, 3, 5)]

ALL_VALIDATION_ERRORS = (
    "bad_clean_source",
    "bad_days",
    "bad_max_files",
    "bad_zone",
    "missing_token",
    "no_format",
    "no_schema",
)
JSON_FIELDS = [
    ("id", "number", True),
    ("id", "string", True),
    ("x", "null", False),
    ("x", "array", False),
]
