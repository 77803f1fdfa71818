"""Test message parsing, flattening and key generation. The malformed messages are synthetic."""

from __future__ import annotations

import json
from hashlib import sha1
from itertools import product

import pytest
from pyspark.sql.types import ArrayType

from railhouse.layout import MessageLayout, nullable_struct, snake_case
from railhouse.operators.messages import (
    decode_messages,
    parse_messages,
    stop_count,
    stop_rows,
)
from railhouse.operators.standardize import standard_rows
from railhouse.quality.report import compute_quality_counts
from railhouse.schemas import (
    LOG_SCHEMA,
    LONG,
    MESSAGES_SCHEMA,
    STANDARD_SCHEMA,
    STOP_ID,
    TEXT,
    TIMETABLE_COLUMN,
    TRAIN_MESSAGE_LAYOUT,
)
from tests.builders import (
    as_text,
    timestamp_at,
    make_df,
    log_record,
    messages,
    stop,
    train,
    collect_sorted,
)

UNPARSEABLE_MESSAGES = [
    None,
    "",
    "not json",
    "7",
    '[{"trainNumber": 1}]',
    "{'trainNumber': 1}",
    '{"TrainNumber": 1}',
]


def test_unparseable_messages_each_yield_one_null_row(spark):
    rows = (
        stop_rows(messages(spark, *UNPARSEABLE_MESSAGES))
        .drop(*MESSAGES_SCHEMA.names)
        .collect()
    )
    assert len(rows) == len(UNPARSEABLE_MESSAGES)
    assert all(set(row) == {None, 0} and row.row_index == 0 for row in rows)


def test_message_truncated_at_any_position_is_unparseable(spark):
    text = as_text(
        train(1, stop(causes=[{"categoryCode": "A"}], trainReady={"accepted": True}))
    )
    prefixes_df = messages(spark, *(text[:length] for length in range(len(text) + 1)))
    for fields in (None, ["train_number"]):
        parsed_df = parse_messages(prefixes_df, fields).where(
            "train_number IS NOT NULL"
        )
        assert collect_sorted(parsed_df, "msg_offset") == [(len(text),)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    message = train(
        "x", stop("AAA", differenceInMinutes=1.5), stop("BBB", cancelled="no")
    )
    stops_df = stop_rows(messages(spark, message))
    columns = (
        "train_number",
        "train_version",
        "station_short_code",
        "difference_in_minutes",
    )
    assert collect_sorted(stops_df, *columns, "cancelled") == [
        (None, 1, "AAA", None, None),
        (None, 1, "BBB", None, None),
    ]


@pytest.mark.parametrize("fields", [None, ["train_type", "station_short_code"]])
def test_non_object_element_nulls_only_the_affected_stop(spark, fields):
    non_objects = [5, "text", "", True, [stop()], as_text(stop())]
    trains = (
        train(1, stop("AAA"), value, stop("BBB"), trainType="IC")
        for value in non_objects
    )
    log_df = messages(spark, *trains)
    actual = collect_sorted(
        stop_rows(log_df, fields), "row_index", "station_short_code", "train_type"
    )
    assert actual == sorted(
        [(0, "AAA", "IC"), (1, None, "IC"), (2, "BBB", "IC")] * len(non_objects)
    )
    assert collect_sorted(
        parse_messages(log_df, [TIMETABLE_COLUMN]).select(stop_count())
    ) == [(3,)] * len(non_objects)


def test_stops_parse_regardless_of_adjacent_elements_and_whitespace(spark):
    timetables = list(
        product([stop("AAA"), None, -1.5, 'a", "b": ', False, []], repeat=3)
    )
    trains = [train(1, *elements, trainType="IC") for elements in timetables]
    log_df = messages(
        spark, *(json.dumps(t, indent=[None, 1][n % 2]) for n, t in enumerate(trains))
    )
    actual = collect_sorted(
        stop_rows(log_df), "msg_offset", "row_index", "station_short_code", "train_type"
    )
    assert actual == [
        (offset, index, "AAA" if isinstance(element, dict) else None, "IC")
        for offset, elements in enumerate(timetables)
        for index, element in enumerate(elements)
    ]


def test_non_object_cause_nulls_only_the_affected_cause(spark):
    delayed_stop = stop("{A", causes=[7, {"categoryCode": "L"}], commercialTrack="4")
    stops_df = stop_rows(messages(spark, train(1, delayed_stop, stop("BBB"))))
    assert collect_sorted(
        stops_df, "station_short_code", "causes.category_code", "commercial_track"
    ) == [
        ("BBB", None, None),
        ("{A", [None, "L"], "4"),
    ]


def test_trains_without_stops_and_null_stops_are_preserved(spark):
    trains = (
        train(1, timeTableRows=[]),
        train(2, timeTableRows=None),
        train(3, None, stop("AAA")),
    )
    stops_df = stop_rows(messages(spark, *trains))
    assert collect_sorted(
        stops_df, "train_number", "row_index", "station_short_code"
    ) == [
        (1, 0, None),
        (2, 0, None),
        (3, 0, None),
        (3, 1, "AAA"),
    ]


def test_train_and_stop_cancellation_are_separate_columns(spark):
    stops_df = stop_rows(
        messages(spark, train(1, stop(cancelled=False), cancelled=True))
    )
    assert collect_sorted(stops_df, "train_cancelled", "cancelled") == [(True, False)]


def test_decoding_preserves_rows_with_invalid_utf8(spark):
    log_df = make_df(spark, [log_record(0, b"a\xffb"), log_record(1, None)], LOG_SCHEMA)
    assert collect_sorted(decode_messages(log_df), "json_value") == [(None,), ("a�b",)]


def test_stop_id_hashes_raw_key_and_skips_nulls(spark):
    trains = (
        train(1, stop(" a", 300)),
        train(2, stop("", scheduledTime=None)),
        "broken",
        None,
    )
    keys = ["1_ a_2024-04-02T05:00:00.000Z_DEPARTURE", "2__DEPARTURE", ""]
    actual = collect_sorted(standard_rows(stop_rows(messages(spark, *trains))), STOP_ID)
    assert actual == sorted((sha1(key.encode()).hexdigest(),) for key in keys)


def test_deduplication_keeps_latest_row_in_log_order_regardless_of_version(spark):
    def make_record(minute, partition, offset, *tracks, version=9):
        message = train(
            1, *(stop(commercialTrack=track) for track in tracks), version=version
        )
        return log_record(offset, None, minute, partition) | {
            "json_value": as_text(message)
        }

    records = [
        make_record(1, 1, 2, "earlier element", None, version=1),
        make_record(1, 1, 1, "earlier offset"),
        make_record(1, 0, 9, "earlier partition"),
        make_record(0, 9, 9, "earlier time"),
    ]
    latest_df = standard_rows(stop_rows(make_df(spark, records, MESSAGES_SCHEMA)))
    assert collect_sorted(
        latest_df, "commercial_track", "train_version", "scheduled_time"
    ) == [(None, 1, timestamp_at(300))]
    assert len(latest_df.select(*STANDARD_SCHEMA.names).columns) == 29


def test_quality_report_counts_duplicate_keys_not_duplicate_rows(spark):
    duplicates = [train(1, stop("AAA"))] * 3
    tz_offset_stop = stop("BBB", scheduledTime="2024-04-02T05:00:00.000+02")
    malformed = train(
        2, tz_offset_stop, stop("", scheduledTime="soon"), departureDate="2.4.2024"
    )
    counts_df = compute_quality_counts(
        stop_rows(messages(spark, *duplicates, malformed, "broken"))
    )
    assert counts_df.first().asDict() == {
        "total_train_travel_records": 6,
        "missing_train_number": 1,
        "missing_departure_date": 1,
        "missing_scheduled_time": 1,
        "missing_station_short_code": 1,
        "missing_row_type": 1,
        "duplicate_records": 1,
        "departure_date_format_errors": 2,
        "scheduled_time_format_errors": 1,
    }


def test_flattens_messages_with_custom_layout(spark):
    schema = nullable_struct(
        id=LONG, orderLines=ArrayType(nullable_struct(id=LONG, partName=TEXT))
    )
    order = {"id": 7, "orderLines": [{"id": 1, "partName": "bolt"}]}
    lines_df = stop_rows(
        messages(spark, order), layout=MessageLayout.of(schema, "orderLines")
    )
    assert collect_sorted(lines_df, "id", "id_2", "part_name") == [(7, 1, "bolt")]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("operatorUICCode", "operator_uic_code"),
        ("lineID", "line_id"),
        ("a.b c", "a_b_c"),
        ("", "field"),
    ],
)
def test_column_names_are_in_snake_case(name, column):
    assert snake_case(name) == column


def test_selecting_unknown_field_raises():
    with pytest.raises(ValueError, match="platform"):
        TRAIN_MESSAGE_LAYOUT.only(["train_number", "platform"])
