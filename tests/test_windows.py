"""Tests for the dates, hours and path patterns covered by a window."""

from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daytide import CustomPaths, DayWindow, HourWindow, dated_files, rule_paths, utc
from daytide.clock import parse_zone
from daytide.functions.paths import listed_path_date, path_date
from daytide.plans.templates import DATE_TOKENS, literal_prefix_folder, expand_braces
from daytide.sources.catalog import SCHEMAS
from tests.compare import to_tuples
from tests.stores import create_df

PATH_TEMPLATE = "logs/{YYYY}/{MM}/{DD}"
TIME_ZONES = (
    "UTC",
    "Europe/Berlin",
    "America/Sao_Paulo",
    "Pacific/Kiritimati",
    "Pacific/Pago_Pago",
    "+05:30",
    "-03:00",
)


@given(
    st.datetimes(datetime(1990, 1, 1), datetime(2100, 1, 1), timezones=st.just(UTC)),
    st.integers(1, 400),
    st.sampled_from(TIME_ZONES),
)
def test_day_window_has_one_fully_resolved_pattern_per_day(now, days, zone):
    window = DayWindow("s3a://bucket/prefix/**/{YYYY}/{MM}/{DD}", days, zone)
    patterns = window.patterns(now)
    assert len(set(patterns)) == days
    assert not any(token in pattern for token in DATE_TOKENS for pattern in patterns)
    assert window.dates(now)[-1] == now.astimezone(parse_zone(zone)).date()
    assert window.dates(now)[-1] - window.dates(now)[0] == timedelta(days=days - 1)


@pytest.mark.parametrize(
    ("end", "patterns"),
    [
        (date(2024, 3, 1), ["logs/2024/02/29", "logs/2024/03/01"]),
        (date(2023, 3, 1), ["logs/2023/02/28", "logs/2023/03/01"]),
        (date(2022, 1, 1), ["logs/2021/12/31", "logs/2022/01/01"]),
        (date(2024, 12, 30), ["logs/2024/12/29", "logs/2024/12/30"]),
    ],
)
def test_default_window_crosses_month_and_year_boundaries(end, patterns):
    assert DayWindow(PATH_TEMPLATE).patterns(end) == patterns


def test_all_token_occurrences_are_replaced():
    window = DayWindow("{DD}/{YYYY}/x-{YYYY}{MM}{DD}-*.log", days=1)
    assert window.patterns(date(2024, 2, 5)) == ["05/2024/x-20240205-*.log"]


@pytest.mark.parametrize(
    ("zone", "day"),
    [
        ("UTC", 1),
        ("Z", 1),
        ("Pacific/Kiritimati", 2),
        ("+13:30", 2),
        ("GMT+14", 2),
        ("+0530", 1),
        ("-10:31", 29),
    ],
)
def test_window_date_depends_on_time_zone(zone, day):
    assert (
        DayWindow(PATH_TEMPLATE, 1, zone).dates(utc("2024-03-01 10:30"))[0].day == day
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"template": None}, "template is required"),
        ({"template": "logs/{YYYY}/{MM}"}, "lacks {DD}"),
        ({"template": "logs/{yyyy}/{mm}/{dd}"}, "lacks {YYYY}"),
        ({"template": "logs/{a,b/{YYYY}/{MM}/{DD}"}, "not a valid glob"),
        ({"format": None}, "format is required"),
        ({"days": 0}, "at least 1"),
        ({"days": "2"}, "whole number"),
        ({"time_zone": "europe/berlin"}, "Unknown time zone"),
        ({"time_zone": "+19:00"}, "Unknown time zone"),
        ({"options": {"maxFilesPerTrigger": 0}}, "at least 1"),
        ({"options": {"maxFilesPerTrigger": 1, "maxBytesPerTrigger": 1}}, "not both"),
        ({"options": {"maxFileAge": "a week"}}, "duration"),
        ({"options": {"cleanSource": "purge"}}, "cleanSource"),
        ({"options": {"cleanSource": "archive"}}, "sourceArchiveDir"),
    ],
)
def test_invalid_source_config_fails_fast(arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        dated_files(**{"template": PATH_TEMPLATE, "format": "json", **arguments})


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="needs a zone"):
        DayWindow(PATH_TEMPLATE).patterns(datetime(2024, 3, 1))


def test_root_defaults_to_literal_prefix_of_template():
    source = dated_files("s3a://bucket/logs/org*/{YYYY}/{MM}/{DD}/", "json")
    assert (source.root, source.scheme.template) == (
        "s3a://bucket/logs",
        "org*/{YYYY}/{MM}/{DD}/",
    )
    assert literal_prefix_folder("{DD}-{MM}-{YYYY}") == ""


def test_only_brace_groups_containing_a_slash_are_expanded():
    assert expand_braces("{a/b,c{1,2/x}}/{d,e}/") == [
        "a/b/{d,e}",
        "c1/{d,e}",
        "c2/x/{d,e}",
    ]


def test_hour_window_deduplicates_repeated_dst_hour():
    window = HourWindow(PATH_TEMPLATE + "/{HH}", 3, "Europe/Berlin")
    assert window.patterns(utc("2024-10-27 01:30")) == [
        "logs/2024/10/27/01",
        "logs/2024/10/27/02",
    ]


def test_custom_paths_evaluates_callback_at_requested_time():
    scheme = CustomPaths(lambda now: [f"x/{now.hour}", "fixed", "fixed"])
    assert scheme.patterns(utc("2024-03-01 07:00")) == ["fixed", "x/7"]


def test_path_rule_start_is_inclusive_and_end_is_exclusive(spark):
    noon = utc("2024-03-01 12:00")
    one_pm = utc("2024-03-01 13:00")
    rules = [
        (1, "open", None, None),
        (2, "begun", noon, one_pm),
        (3, "over", None, noon),
        (4, None, None, None),
    ]
    scheme = rule_paths(
        lambda: create_df(
            spark, SCHEMAS["path_rules"], [*rules, (5, "backwards", one_pm, noon)]
        )
    )
    assert scheme.patterns(noon) == ["begun", "open"]


@pytest.mark.parametrize(
    ("template", "dates"),
    [
        (
            "a/*/{YYYY}/{MM}/{DD}/",
            {
                "a/t/2024/02/29/f": date(2024, 2, 29),
                "a/t/2024/02/29": date(2024, 2, 29),
                "a/t/2023/02/29/f": None,
                "a/t/2024/2/9/f": None,
                "a/t/2024/02/29/05/f": None,
                "a/t/u/2024/02/29/f": None,
                "A/t/2024/02/29/f": None,
                "2024-02-29": None,
            },
        ),
        (
            "s/{YYYY}/x.{YYYY}{MM}{DD}-*",
            {"s/2024/x.20240301-a": date(2024, 3, 1), "s/2023/x.20240301-a": None},
        ),
        (
            "{new/{YYYY}-{MM},old/{MM}.{YYYY}}/{DD}",
            {
                "new/2024-03/01/f": date(2024, 3, 1),
                "old/03.2024/02/f": date(2024, 3, 2),
            },
        ),
        (
            "o[!0-4]?,(x)/{DD}{MM}{YYYY}",
            {"o5a,(x)/01032024/f": date(2024, 3, 1), "o4a,(x)/01032024/f": None},
        ),
        ("é?[a-c]\\*{DD}{MM}/*-{YYYY}", {"éxb*0103/1999-2024/f": date(2024, 3, 1)}),
        ("é?[a-c]\\*{DD}{MM}/{YYYY}-*", {"éxb*0103/2024-1999/f": date(2024, 3, 1)}),
        ("{broken/{YYYY}{MM}{DD}", {"broken/20240301/f": None}),
    ],
)
def test_partition_date_is_extracted_from_path(spark, template, dates):
    paths_df = create_df(spark, "path string", [(path,) for path in dates])
    assert (
        dict(to_tuples(paths_df.select("path", path_date("path", template)))) == dates
    )
    extracted_dates = dict(
        to_tuples(paths_df.select("path", listed_path_date(F.col("path"), template)))
    )
    assert all(
        extracted_dates[path] == expected_date
        for path, expected_date in dates.items()
        if expected_date
    )
