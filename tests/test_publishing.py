"""Test publishing API responses to the log and republishing from the standard zone.

The malformed response bodies are synthetic.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from functools import partial

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railhouse.functions.json_text import split_array
from railhouse.operators.messages import stop_rows
from railhouse.operators.standardize import build_time_conversions
from railhouse.plans.publish import publish_responses
from railhouse.plans.queries import republish_standard_trains
from railhouse.quality.delivery import compute_partition_health
from railhouse.schemas import (
    MESSAGE_ORDER,
    RESPONSES_SCHEMA,
    RUN_KEY,
    STOP_FIELDS,
    TRAIN_FIELDS,
)
from railhouse.sources.log import ParquetLog
from railhouse.sources.snapshot import Snapshot
from railhouse.sources.tables import WriteId
from tests.builders import timestamp_at, evaluate, write_table

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.text()
    | st.sampled_from(["null", "{}", 1.5]),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
)


def write_responses(path, *responses):
    rows = (
        {
            "fetch_id": fetch_id,
            "fetched_at": timestamp_at(0),
            "http_status": status,
            "response_body": body,
        }
        for fetch_id, status, body in responses
    )
    return write_table(path / "responses.parquet", rows, RESPONSES_SCHEMA)


@given(arrays=st.lists(st.lists(json_values, max_size=4), min_size=10, max_size=20))
def test_split_array_preserves_json_values(spark, arrays):
    actual = evaluate(spark, split_array(F.col("text")), map(json.dumps, arrays))
    assert [
        [json.loads(element) for element in elements] for elements in actual
    ] == arrays


def test_split_array_preserves_numeric_precision(spark):
    numbers = ["0.12345678901234567890123", "12345678901234567890.5", "1e400"]
    numbers += ["-1.50E-3", "9" * 1200]
    bodies = [
        f'[{n}, {{"a": [{n} ,7], "1.5,": "x\\"2.5]"}}, "{n}", {n}]' for n in numbers
    ]
    parse_exact = partial(json.loads, parse_float=Decimal)
    actual = evaluate(spark, split_array(F.col("text")), bodies)
    assert [list(map(parse_exact, elements)) for elements in actual] == list(
        map(parse_exact, bodies)
    )


def test_split_array_returns_null_for_malformed_or_non_array_json(spark):
    bodies = [
        None,
        "",
        " ",
        "{}",
        "1",
        "null",
        "[1",
        "[1,]",
        "[1] x",
        "[1],[2]",
        "['a']",
        "[NaN]",
    ]
    bodies += ["[01.5]", "[1.]", "[1.5.5]", "[{1.5: 2}]", "[--1.5]"]
    assert evaluate(spark, split_array(F.col("text")), bodies) == [None] * len(bodies)


def test_publishes_keyless_utf8_messages_in_fetch_order(
    spark, tmp_path, like_a_cluster
):
    responses = [
        (fetch_id, 200, f'["ä{fetch_id}", {fetch_id}]')
        for fetch_id in reversed(range(40))
    ]
    publish_responses(
        spark, write_responses(tmp_path, *responses), str(tmp_path / "log")
    )
    records = (
        ParquetLog(spark, str(tmp_path / "log")).read().sort(*MESSAGE_ORDER).collect()
    )
    expected = [
        text.encode()
        for fetch_id in range(40)
        for text in (f'"ä{fetch_id}"', str(fetch_id))
    ]
    assert [record.msg_value for record in records] == expected
    assert {record.msg_key for record in records} == {None}
    assert len({record.msg_partition for record in records}) > 1


def test_logs_warning_for_responses_without_messages(spark, tmp_path, caplog):
    responses = (
        (1, 200, "[1]"),
        (2, 500, "[1]"),
        (3, 404, None),
        (4, 200, "[]"),
        (5, None, "[1]"),
    )
    publish_responses(
        spark, write_responses(tmp_path, *responses), str(tmp_path / "log")
    )
    assert sorted(caplog.messages) == [
        "No message from 1 response(s): empty_array",
        "No message from 1 response(s): no_status",
        "No message from 2 response(s): error_status",
    ]


def test_new_run_continues_offsets_and_resumed_run_is_idempotent(spark, tmp_path):
    responses_path = write_responses(tmp_path, (1, 200, "[1, 2]"))
    log_path = str(tmp_path / "log")
    for run_id in ("first", "first", "second"):
        publish_responses(spark, responses_path, log_path, WriteId(run_id))
    assert sorted(
        row.msg_offset for row in ParquetLog(spark, log_path).read().collect()
    ) == [0, 1, 2, 3]


def test_each_partition_continues_from_its_last_offset(spark, tmp_path, like_a_cluster):
    responses_path = write_responses(
        tmp_path, *((n, 200, json.dumps([0] * n)) for n in range(1, 30))
    )
    for _ in range(2):
        publish_responses(spark, responses_path, str(tmp_path / "log"))
    health = compute_partition_health(
        ParquetLog(spark, str(tmp_path / "log")).read()
    ).collect()
    assert len(health) > 1 and {partition.missing_offsets for partition in health} == {
        0
    }


def group_by_run(df):
    runs = defaultdict(list)
    for row in df.collect():
        runs[row.train_number, row.departure_date].append(row)
    return runs


def truncate_to_milliseconds(row, fields):
    def truncate(value):
        is_timestamp = isinstance(value, datetime)
        return value.isoformat(timespec="milliseconds") if is_timestamp else value

    return [truncate(row[field]) for field in fields]


def test_republished_messages_round_trip_to_stored_rows(spark, any_data):
    sort_order = map(
        F.asc_nulls_last, ("scheduled_time", "row_type", "train_travel_id")
    )
    stored = group_by_run(
        Snapshot(spark, any_data).standard().dropna(subset=RUN_KEY).sort(*sort_order)
    )
    published_df = republish_standard_trains(spark, any_data)
    stops_df = stop_rows(published_df.select("json_value"))
    parsed = group_by_run(
        stops_df.withColumns(build_time_conversions(stops_df)).sort("row_index")
    )
    summaries = group_by_run(published_df)

    assert parsed.keys() == summaries.keys() == stored.keys()
    for run_key, rows in stored.items():
        latest = max(rows, key=lambda row: (row.message_timestamp, row.train_travel_id))
        assert all(parsed[run_key][0][field] == latest[field] for field in TRAIN_FIELDS)
        for actual, expected in zip(parsed[run_key], rows, strict=True):
            assert truncate_to_milliseconds(
                actual, STOP_FIELDS
            ) == truncate_to_milliseconds(expected, STOP_FIELDS)
        endpoints = rows[0].station_short_code, rows[-1].station_short_code
        assert [row[3:] for row in summaries[run_key]] == [
            (latest.train_version, len(rows), *endpoints)
        ]
