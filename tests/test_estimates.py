"""Test that sketch-based queries stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import batched
from random import Random

import pytest

from railhouse.analytics.queries import approx_delay_percentiles
from railhouse.catalog import load_sql
from railhouse.quality.queries import approx_distinct_daily, approx_hot_keys
from tests.builders import (
    timestamp_at,
    log_record,
    stop,
    stored_row,
    train,
    write_snapshot,
)
from tests.comparison import connect


@pytest.fixture(scope="module")
def varied_data(tmp_path_factory):
    """Write a snapshot with more distinct values than any of the sketches can track exactly."""
    rng = Random(5)
    stations = [f"S{n}" for n in range(30_000)] + ["JUST_HOT"] * 410 + ["HUB"] * 10_000
    rng.shuffle(stations)
    trains = (
        train(rng.randrange(9_000), *map(stop, route)) for route in batched(stations, 4)
    )
    log = [
        log_record(offset, message, offset % 3 * 1440)
        for offset, message in enumerate(trains)
    ]
    delays = (rng.expovariate(0.1) - 2 for _ in range(20_000))
    rows = [
        stored_row(n, "HUB", "ARRIVAL", 0, actual_time=timestamp_at(d))
        for n, d in enumerate(delays)
    ]
    return write_snapshot(
        tmp_path_factory.mktemp("varied"), train_messages=log, standard_zone=rows
    )


@pytest.fixture(params=["usual_data", "odd_data", "varied_data"])
def data(request):
    return request.getfixturevalue(request.param)


def query_stop_rows(data, select_clause, suffix=""):
    return (
        connect(data)
        .sql(f"{select_clause} FROM ({load_sql('checked_stop_rows')}) {suffix}")
        .fetchall()
    )


def test_distinct_counts_are_within_five_percent(spark, data):
    select_clause = """SELECT message_timestamp::DATE AS day, count(*), count(DISTINCT train_number),
        count(DISTINCT station_short_code), count(DISTINCT train_travel_id)"""
    exact = {
        day: counts
        for day, *counts in query_stop_rows(
            data, select_clause, "GROUP BY ROLLUP (day)"
        )
    }
    actual = {
        day: counts for day, *counts in approx_distinct_daily(spark, data).collect()
    }
    assert actual.keys() == exact.keys()
    for day, counts in exact.items():
        assert actual[day][0] == counts[0]
        assert actual[day] == pytest.approx(counts, rel=0.05, abs=2)


def test_returns_all_hot_keys_and_no_infrequent_keys(spark, data):
    stops = query_stop_rows(data, "SELECT train_number::VARCHAR, station_short_code")
    exact = Counter(key for row in stops for key in zip(("train", "station"), row))
    actual = approx_hot_keys(spark, data).collect()
    hot_keys = {
        key
        for key, count in exact.items()
        if count >= len(stops) / 100 and key[1] is not None
    }
    assert hot_keys <= {row[:2] for row in actual}
    assert len(actual) == len({row[:2] for row in actual})
    for key_type, value, estimate, total in actual:
        assert value is not None and total == len(stops)
        assert exact[key_type, value] >= total / 200
        assert abs(estimate - exact[key_type, value]) <= total / 200


def test_percentiles_are_observed_delays_within_rank_error(spark, data):
    delays = defaultdict(list)
    sql = "SELECT station_short_code, actual_time - scheduled_time FROM standard_zone ORDER BY 2"
    for station, delay in connect(data).sql(sql).fetchall():
        if station is not None and delay is not None:
            delays[station].append(int(delay.total_seconds()))
    actual = approx_delay_percentiles(spark, data).collect()
    assert {row[0]: row.measured for row in actual} == {
        s: len(v) for s, v in delays.items()
    }
    for station, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays[station]
            assert bisect_right(delays[station], estimate) >= math.floor(
                (quantile - 0.005) * count
            )
            assert bisect_left(delays[station], estimate) <= math.ceil(
                (quantile + 0.005) * count
            )
