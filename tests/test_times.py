"""Strict and lenient parsing of dates and timestamps. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from railhouse.functions import times
from railhouse.functions.repair import repair_code, repair_date, repair_time
from railhouse.layout import nullable_struct
from railhouse.quality.formats import (
    DATE_PATTERN,
    TIME_PATTERN,
    violates_pattern,
    count_pattern_errors,
)
from railhouse.schemas import TEXT, TIME
from tests.builders import timestamp_at, evaluate, make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("like_a_cluster")

VALID_DATES = {
    "2024-04-02": date(2024, 4, 2),
    "2024-02-29": date(2024, 2, 29),
    None: None,
}
INVALID_DATES = [
    "",
    " 2024-04-02",
    "2024-04-02\n",
    "2024-4-2",
    "02.04.2024",
    "2023-02-29",
    "２０２４-04-02",
]
VALID_TIMESTAMPS = {
    "2024-04-02T05:07:00.000Z": datetime(2024, 4, 2, 5, 7),
    "2024-04-02T05:07:00.5Z": datetime(2024, 4, 2, 5, 7, 0, 500_000),
    # This hour falls in the DST gap of the session time zone.
    "2024-03-31T03:30:00.00Z": datetime(2024, 3, 31, 3, 30),
    None: None,
}
OFFSET_TIMESTAMPS = [
    f"2024-04-02T05:07:00.000{offset}" for offset in ("+02", "-0230", "+1800")
]
INVALID_TIMESTAMPS = [
    "",
    "2024-04-02T05:07:00Z",
    "2024-04-02T05:07:00.000",
    "2024-04-02T05:07:00.0000Z",
    "2024-04-02T05:07:00.000Z ",
    "2024-04-02 05:07:00.000Z",
    "2024-04-02T05:07:00.000+02:00",
    "2024-04-02T05:07:00.000+1801",
    "2024-04-02T24:00:00.000Z",
    "2024-04-02T23:59:60.000Z",
    "2024-02-30T05:07:00.000Z",
]


def assert_function_outputs(spark, function, expected):
    assert (
        dict(zip(expected, evaluate(spark, function(F.col("text")), expected)))
        == expected
    )


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    assert_function_outputs(
        spark, times.parse_date, VALID_DATES | dict.fromkeys(INVALID_DATES)
    )


def test_parse_time_accepts_only_valid_utc_timestamps_in_exact_format(spark):
    assert_function_outputs(
        spark,
        times.parse_time,
        VALID_TIMESTAMPS | dict.fromkeys(OFFSET_TIMESTAMPS + INVALID_TIMESTAMPS),
    )


def test_null_date_is_not_malformed(spark):
    expected = dict.fromkeys(VALID_DATES, False) | dict.fromkeys(INVALID_DATES, True)
    assert_function_outputs(spark, times.is_malformed_date, expected)
    assert_function_outputs(
        spark, lambda text: violates_pattern(text, DATE_PATTERN), expected
    )


def test_timestamp_with_offset_is_not_malformed(spark):
    expected = dict.fromkeys(
        [*VALID_TIMESTAMPS, *OFFSET_TIMESTAMPS], False
    ) | dict.fromkeys(INVALID_TIMESTAMPS, True)
    assert_function_outputs(spark, times.is_malformed_time, expected)
    assert_function_outputs(
        spark, lambda text: violates_pattern(text, TIME_PATTERN), expected
    )


def test_each_column_is_checked_against_its_own_pattern(spark):
    rows = [
        {"day": "02.04.2024", "clock": "25:00"},
        {"day": "2024-04-02"},
        {"day": "x"},
    ]
    df = make_df(spark, rows, nullable_struct(day=TEXT, clock=TEXT))
    assert collect_sorted(
        count_pattern_errors(df, {"day": "dd.MM.yyyy", "clock": "HH:mm"})
    ) == [
        ("clock", "HH:mm", 1, 1),
        ("day", "dd.MM.yyyy", 3, 2),
    ]


def test_codes_are_trimmed_and_upper_cased(spark):
    assert_function_outputs(
        spark, repair_code, {" äöy ": "ÄÖY", "  ": None, "\tab": "\tAB", None: None}
    )


def test_repair_date_accepts_dashed_and_dotted_formats(spark):
    repairable = dict.fromkeys(
        ["2024-4-2", " 2.4.2024 ", "02.04.2024"], date(2024, 4, 2)
    )
    assert_function_outputs(
        spark,
        repair_date,
        repairable | dict.fromkeys(["30.2.2024", "2024", "2024-4-2 x", ""]),
    )


def test_repair_time_normalizes_to_utc(spark):
    time_suffixes = [
        " 05:07:00",
        "T05:07:00Z",
        "T07:07:00.0+02",
        "T07:37:00+02:30",
        "T04:07:00-0100",
    ]
    repairable = {
        f"2024-04-02{suffix}": datetime(2024, 4, 2, 5, 7) for suffix in time_suffixes
    }
    unrepairable = dict.fromkeys(
        ["2024-04-02", "2024-04-02T05:07", "2024-04-02T05:07:00+19", None]
    )
    assert_function_outputs(spark, repair_time, repairable | unrepairable)


def test_durations_and_interval_flooring(spark):
    rows = [
        {
            "start": timestamp_at(44.99),
            "end": timestamp_at(44.99) - timedelta(seconds=1.5),
        }
    ]
    result_df = make_df(spark, rows, nullable_struct(start=TIME, end=TIME)).select(
        times.whole_seconds("start", "end"),
        times.exact_seconds("start", "end"),
        times.floor_to_interval("start", 15),
    )
    assert collect_sorted(result_df) == [(-1, -1.5, timestamp_at(30))]


def test_time_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = (
        timestamp_at(300).replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=3)))
    )
    assert evaluate(spark, times.time_literal(aware_datetime), [""]) == [
        timestamp_at(300)
    ]
