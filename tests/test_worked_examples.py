"""Query boundary cases checked against hand-computed results. Test data is synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from railhouse.catalog import discover_queries
from tests.builders import (
    DAY,
    timestamp_at,
    format_feed_time,
    log_record,
    stop,
    stored_row,
    train,
    collect_sorted,
    write_snapshot,
)

QUERIES = discover_queries()
SECOND, MIDNIGHT = 1 / 60, 1440
NEXT_DAY = DAY + timedelta(1)


@pytest.fixture
def result(spark, tmp_path):
    """Provide a query runner that takes standard zone rows and other tables and returns sorted rows."""

    def run_query(name, rows=(), **tables):
        return collect_sorted(
            QUERIES[name](spark, write_snapshot(tmp_path, standard_zone=rows, **tables))
        )

    return run_query


def _row(event_type, train_number, station, minute, late, overrides):
    if late is not None:
        overrides |= {
            "actual_time": timestamp_at(minute + late),
            "difference_in_minutes": int(late),
        }
    return stored_row(train_number, station, event_type, minute, **overrides)


def arrives(train_number, station, minute, late=None, **overrides):
    return _row("ARRIVAL", train_number, station, minute, late, overrides)


def departs(train_number, station, minute, late=None, **overrides):
    return _row("DEPARTURE", train_number, station, minute, late, overrides)


def test_daily_punctuality_allows_five_minute_delay_and_splits_at_midnight(result):
    rows = [
        arrives(1, "A", MIDNIGHT - SECOND, late=5),
        arrives(2, "A", 0, late=6),
        arrives(3, "A", 0, late=9, cancelled=True),
        arrives(4, "A", 0, late=9, commercial_stop=None),
        arrives(5, "A", MIDNIGHT, difference_in_minutes=9),
    ]
    assert result("station_punctuality_daily", rows) == [
        ("A", DAY, 3, 1, 2, 1, 0.5, 5.5),
        ("A", NEXT_DAY, 1, 0, 0, 0, None, None),
    ]


def test_weekly_performance_groups_monday_through_sunday(result):
    monday = DAY - timedelta(1)
    rows = [
        arrives(1, "A", 0, late=5, departure_date=monday),
        arrives(
            1, "A", 0, late=6, departure_date=monday + timedelta(6), cancelled=True
        ),
        arrives(
            1,
            "A",
            0,
            late=0,
            departure_date=monday + timedelta(7),
            train_cancelled=True,
        ),
    ]
    assert result("operator_performance_weekly", rows) == [
        (monday, None, None, 2, 0, 1, 2, 0.5, 5.5),
        (monday + timedelta(7), None, None, 1, 1, 0, 0, None, None),
    ]


def test_only_on_time_run_ends_late_streak(result):
    delays = [6, None, 7, 8, 5, 6, 6]
    rows = [
        arrives(1, "A", 0, d, departure_date=DAY + timedelta(n))
        for n, d in enumerate(delays)
    ]
    assert result("chronic_late_trains", rows) == [
        (1, DAY, DAY + timedelta(3), 3, 21, 8)
    ]


def test_connections_require_five_to_thirty_minute_scheduled_gap_and_two_minute_transfer(
    result,
):
    waits = {"A": 5 - SECOND, "B": 5, "C": 30, "D": 30 + SECOND}
    delays = {"A": 0, "B": 3, "C": 28 + SECOND, "D": 0}
    rows = [arrives(1, station, MIDNIGHT - 1, late) for station, late in delays.items()]
    rows += [
        departs(2, station, MIDNIGHT - 1 + wait, 0) for station, wait in waits.items()
    ]
    rows.append(departs(1, "D", MIDNIGHT + 9, 0))
    assert result("missed_connections", rows) == [
        ("B", 1, 0, 0, 1, 0),
        ("C", 1, 0, 0, 0, 1),
    ]


def test_adjacent_dwells_do_not_conflict_and_one_extra_minute_is_not_an_overrun(result):
    dwells = [(1, 0, 9, 1), (2, 10, 18, 2), (3, 20 - SECOND, 20, 0)]
    rows = [
        arrives(train_number, "A", start, 0, commercial_track="1")
        for train_number, start, *_ in dwells
    ]
    rows += [
        departs(train_number, "A", end, late) for train_number, _, end, late in dwells
    ]
    conflicts = [row[1:] for row in result("track_occupancy_conflicts", rows)]
    assert conflicts == [
        (3, "A", "1", timestamp_at(20 - SECOND), timestamp_at(20), timestamp_at(20))
    ]
    assert result("station_dwell_times", rows) == [("A", 3, 1021 / 3, 1201 / 3, 600, 1)]


def test_peak_hour_window_is_end_exclusive_and_can_span_midnight(result):
    rows = [
        arrives(n, "A", minute)
        for n, minute in enumerate([0, 60, 1410, 1440, 1469, 1470])
    ]
    assert result("station_peak_hours", rows) == [
        ("A", DAY, 3, 3, timestamp_at(1410)),
        ("A", NEXT_DAY, 3, 3, timestamp_at(1440)),
    ]


def test_running_time_percentiles_are_not_interpolated(result):
    rows = [departs(n, "A", 0, 0) for n in range(5)]
    rows += [arrives(n, "B", 10, late) for n, late in enumerate([0, 1, 2, 3, -11])]
    assert result("segment_running_times", rows) == [
        ("A", "B", 5, 4, 600, 660, 780, -5)
    ]


def test_duplicate_delay_causes_count_once_and_ties_share_a_rank(result):
    cause_delays = [("LL", 4), ("MN", 4), ("N", 1), ("M", -9)]
    rows = [
        arrives(n, "A", 0, late, causes=[{"category_code": code} for code in codes])
        for n, (codes, late) in enumerate(cause_delays)
    ]
    assert [row[1::2] + row[4::2] for row in result("delay_cause_ranking", rows)] == [
        ("L", 2, 4, 1, 2),
        ("M", 2, 4, 2, 2),
        ("N", 2, 5, 2, 1),
    ]


def test_ready_notice_at_scheduled_departure_is_not_late(result):
    ready_times = [
        format_feed_time(timestamp_at(10)),
        format_feed_time(timestamp_at(11)),
        "2024-04-02T00:00:00.000+02",
    ]
    rows = [
        departs(n, "A", 10, train_ready={"ready_timestamp": t})
        for n, t in enumerate(ready_times)
    ]
    assert result("train_ready_lead_times", rows) == [(None, None, 3, 0, 2, 1, -30)]


def test_run_that_revisits_a_station_counts_once(result):
    rows = [
        departs(1, "A", 0),
        arrives(1, "B", 10),
        departs(1, "B", 11),
        arrives(1, "A", 20),
    ]
    rows += [departs(1, "A", 30), arrives(1, "B", 30), arrives(1, "B", 37)]
    assert result("direct_journey_times", rows) == [
        ("A", "B", 1, 1, 7 * 60, 37 * 60),
        ("B", "A", 1, 1, 9 * 60, 9 * 60),
    ]


def test_hub_journeys_start_from_4am_and_require_five_minute_transfers(result):
    legs = [
        ("HUB", 240 - SECOND, "EARLY", 250),
        ("HUB", 240, "A", 250),
        ("A", 255 - SECOND, "B", 256),
        ("A", 255, "B", 270),
        ("HUB", 300, "C", MIDNIGHT + 1),
        ("HUB", 400, "D", 410),
    ]
    rows = [departs(n, *leg[:2]) for n, leg in enumerate(legs)]
    rows += [arrives(n, *leg[2:]) for n, leg in enumerate(legs)]
    earliest_arrivals = {"A": 250, "B": 270, "C": MIDNIGHT + 1, "D": 410}
    expected = [
        (DAY, station, timestamp_at(minute))
        for station, minute in earliest_arrivals.items()
    ]
    assert result("earliest_arrivals_from_hub", rows) == expected
    assert result("fastest_times_from_hub", rows)[:2] == [("A", 600, 1), ("B", 661, 2)]


def test_missing_times_are_interpolated_and_floored_even_for_negative_intervals(result):
    rows = [
        departs(1, "A", 0, 0),
        arrives(1, "B", 1),
        arrives(1, "X", 2, 50, cancelled=True),
    ]
    rows += [arrives(1, "C", 7, -8), arrives(1, "D", 8)]
    rows += [arrives(2, "A", 5, 1), arrives(2, "B", 5), arrives(2, "C", 5, 9)]
    filled = [
        (row[1], row[3], row[-1]) for row in result("fill_missing_actual_times", rows)
    ]
    assert filled == [(1, "B", timestamp_at(-9 * SECOND)), (2, "B", timestamp_at(6))]


def test_estimate_fifteen_minute_horizon_and_one_minute_tolerance_are_inclusive(result):
    def make_message(minute, **field_minutes):
        fields = {
            name: format_feed_time(timestamp_at(value))
            for name, value in field_minutes.items()
        }
        return log_record(0, train(1, stop(**fields)), minute)

    log = [make_message(285, liveEstimateTime=301)] * 2 + [
        make_message(285 + SECOND, liveEstimateTime=298)
    ]
    log += [
        make_message(300, liveEstimateTime=0),
        make_message(301, actualTime=0),
        make_message(302, actualTime=300),
    ]
    assert result("live_estimate_accuracy", train_messages=log) == [
        (None, 5, 1, -120, 120, 0),
        (None, 15, 2, 60, 60, 1),
    ]


def test_fifteen_minute_gap_is_not_an_outage(result):
    minutes = [1410, 1425, 1440 + SECOND]
    log = [
        log_record(0, None, minute, partition)
        for partition, minute in enumerate(minutes)
    ]
    assert result("feed_outages", train_messages=log) == [
        (timestamp_at(1425), timestamp_at(1440 + SECOND), 901)
    ]


def test_reports_unreadable_message_reasons_and_counts_skipped_offsets(result):
    payloads = [
        None,
        " ",
        "[1]",
        '{"trainNumber":1',
        '{"TrainNumber":1}',
        '{"version":1}',
    ]
    log = [log_record(2 * n, payload) for n, payload in enumerate(payloads)]
    reasons = [row[3] for row in result("unreadable_messages", train_messages=log)]
    assert reasons == [
        "no_value",
        "blank",
        "not_an_object",
        "broken_object",
        "no_known_field",
    ]
    assert result("log_partition_health", train_messages=log) == [
        (0, 6, 50, 0, 10, 5, 0, timestamp_at(0))
    ]


def test_empty_array_response_ends_failed_fetch_streak(result):
    calls = [(500, "[1]"), (200, "[1"), (200, "[]"), (None, None)]
    responses = [
        {
            "fetch_id": n,
            "fetched_at": timestamp_at(n),
            "http_status": status,
            "response_body": body,
        }
        for n, (status, body) in enumerate(calls)
    ]
    streaks = result("failed_fetch_streaks", api_responses=responses)
    assert streaks == [
        (0, timestamp_at(0), 2, timestamp_at(2)),
        (3, timestamp_at(3), 1, None),
    ]


def test_malformed_timestamps_are_counted_per_field(spark, large_data):
    malformed_df = QUERIES["timestamp_format_errors"](spark, large_data).where(
        "verdict = 'malformed'"
    )
    malformed_by_field = dict(
        malformed_df.groupBy("field_name").sum("row_count").collect()
    )
    error_counts_df = QUERIES["format_error_counts"](spark, large_data).where(
        "format_errors > 0"
    )
    errors_by_column = dict(
        collect_sorted(error_counts_df, "column_name", "format_errors")
    )
    assert (
        errors_by_column.pop("departure_date")
        and "ready_timestamp" in malformed_by_field
        and errors_by_column == malformed_by_field
    )
