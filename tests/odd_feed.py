"""Generate a small fuzzed snapshot with many ties, nulls, duplicates and malformed strings.

All data, including the corrupted JSON, is synthetic. Values are drawn from small sets so that
keys collide and timestamps fall exactly on the boundaries that the queries check.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from hashlib import sha1
from itertools import product
from pathlib import Path
from random import Random
from typing import Any

from tests.builders import (
    as_text,
    timestamp_at,
    format_feed_time,
    log_record,
    stop,
    stored_row,
    train,
    write_snapshot,
)

LARGE_OFFSET = 2**33
STATIONS = ["HUB", "HUB", "HUB", "AAA", "BBB", "CCC", "ÄÖY"]
EDGE_CASE_STATIONS = [None, "", "hub", " HUB ", "äöy", "HUB_2024-04-01T23:30:00.000Z"]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-4-2",
    "02.04.2024",
    "2024-02-30",
    " 2024-04-02",
    "2024-04-02x",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "soon",
    "2024-03-31T03:30:00.000Z",
    "2024-04-01T23:30:00.5Z",
    "2024-04-01T23:30:00Z",
    "2024-04-01 23:30:00",
    "2024-04-02T01:30:00.000+02",
    "2024-04-02T01:30:00.000+0200",
    "2024-04-02T01:30:00.000+02:00",
    "2024-04-02T01:30:00.000+19",
    "2024-04-01T24:00:00.000Z",
    "2024-02-30T10:00:00.000Z",
    "2124-04-01T23:30:00.000Z",
]
UNPARSEABLE_MESSAGES = [
    None,
    "",
    "{}",
    "[]",
    "7",
    "null",
    "<html>",
    '{"trainNumber": 1, "timeTableRows": [{',
]
CAUSES = [
    None,
    [],
    [],
    [None],
    [("A", "A1")],
    [("A", "A1")] * 2 + [("B", None)],
    [(None, None)],
]


class _FuzzRandom(Random):
    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        return default if self.random() < 0.85 else self.choice(edge_cases)


def _random_stop(rng: _FuzzRandom) -> dict | None:
    minute = rng.choice([-30, 295, 300, 305, 360])
    delay = rng.choice([-1, 0, 5, 6, 60])
    event_time = format_feed_time(timestamp_at(minute + delay))
    element = stop(
        rng.mostly(rng.choice(STATIONS), *EDGE_CASE_STATIONS),
        kind=rng.mostly(rng.choice(["ARRIVAL", "DEPARTURE"]), None, "arrival ", ""),
        scheduledTime=rng.mostly(
            format_feed_time(timestamp_at(minute)), *EDGE_CASE_TIMES
        ),
        actualTime=rng.mostly(rng.choice([None, event_time]), *EDGE_CASE_TIMES),
        liveEstimateTime=rng.mostly(
            rng.choice([None, event_time, event_time]), *EDGE_CASE_TIMES
        ),
        estimateSource=rng.choice([None, "AUTO"]),
        differenceInMinutes=rng.mostly(delay, None, "6", 6.5),
        commercialStop=rng.mostly(True, False, None, "yes"),
        commercialTrack=rng.choice(["1", "1", "2", "", None]),
        cancelled=rng.mostly(False, True, None, 0),
        causes=rng.mostly(
            [], None, [None, {"categoryCode": "A", "categoryCodeId": "x", "n": 1}]
        ),
        trainReady=rng.mostly(
            None, {}, {"source": "APP", "timestamp": rng.choice(EDGE_CASE_TIMES)}
        ),
    )
    return rng.mostly(element, element, element, None, {})


def _random_train(rng: _FuzzRandom) -> dict:
    stops = [_random_stop(rng) for _ in range(rng.randint(1, 6))]
    return train(
        rng.mostly(rng.choice([1, 1, 2, 3]), None, "1", 1.5, 2**63, -4),
        departureDate=rng.mostly(
            rng.choice(["2024-04-01", "2024-04-02"]), *EDGE_CASE_DATES
        ),
        version=rng.mostly(rng.randint(1, 9), None),
        operatorShortCode=rng.choice(["north", "south", None]),
        runningCurrently=rng.choice([True, False, None]),
        timetableAcceptanceDate=rng.choice(EDGE_CASE_TIMES),
        timeTableRows=rng.mostly(stops, stops + stops[:1], [], None),
        **rng.mostly(
            {}, {"TrainNumber": 1}, {"note": {"å": [[1], [2.5]]}}, {"extra": None}
        ),
    )


def _random_message_texts(rng: _FuzzRandom, count: int) -> list[str | None]:
    texts = [
        *UNPARSEABLE_MESSAGES,
        *(as_text(_random_train(rng)) for _ in range(count)),
    ]
    # Add two natural keys that collide on the same ID, in both arrival orders.
    original = train(
        8,
        stop(
            "HUB",
            -30,
            actualTime=format_feed_time(timestamp_at(-20)),
            differenceInMinutes=10,
        ),
    )
    colliding = train(8, stop(EDGE_CASE_STATIONS[-1], scheduledTime=None))
    texts += [as_text(original), as_text(colliding)] * 2 + rng.choices(
        texts, k=count // 4
    )
    return rng.sample(texts, len(texts))


def _random_log(rng: _FuzzRandom) -> list[dict]:
    records = []
    minute = -900
    offsets = [0, 5, LARGE_OFFSET]
    for text in _random_message_texts(rng, 150):
        minute += rng.choice([0, 0, 0, 1, 5, 15, 16, 30, 31])
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.mostly(1, 7)
        message_minute = minute - rng.mostly(0, 60, 61, 1500)
        records.append(log_record(offsets[partition], text, message_minute, partition))
    return rng.sample(records, len(records))


def _random_landing_rows(rng: _FuzzRandom, log: list[dict]) -> list[dict]:
    messages = [
        (r["message_timestamp"], r["msg_value"]) for r in rng.choices(log, k=80)
    ]
    messages += [
        (timestamp_at(-1000 - rng.randrange(3)), text)
        for text in _random_message_texts(rng, 40)
    ]
    return [
        {"message_timestamp": timestamp, "json_value": text}
        for timestamp, text in messages
    ]


def _random_responses(rng: _FuzzRandom) -> list[dict]:
    bodies = [
        *UNPARSEABLE_MESSAGES,
        " ",
        '[{"trainNumber": 1}',
        '[{"trainNumber": 1}] and more',
    ]
    for _ in range(20):
        elements = [
            rng.mostly(_random_train(rng), None, 7, 'a "text"', [1], True)
            for _ in range(4)
        ]
        bodies.append(json.dumps(elements, indent=rng.choice([None, 2])))
    return [
        {
            "fetch_id": fetch_id,
            "fetched_at": timestamp_at(rng.randrange(4)),
            "http_status": rng.mostly(200, None, 399, 400),
            "response_body": body,
        }
        for fetch_id, body in zip(rng.sample(range(-5, 99), len(bodies)), bodies)
    ]


def _random_run(rng: _FuzzRandom, train_number: int, day: date) -> list[dict]:
    rows = []
    minute = rng.choice([175, 235, 240, 245, 270, 1420])
    delay = rng.choice([0, 3, 6, 6])
    stations = rng.choices(
        ["XXX", "YYY"] if train_number == 1 else STATIONS, k=rng.randint(2, 6)
    )
    for station, row_type in list(product(stations, ["ARRIVAL", "DEPARTURE"]))[1:-1]:
        minute += rng.mostly(rng.choice([0, 5, 5, 10, 30]), 0.01, 60)
        delay += rng.mostly(0, -3, 1, 2, 3)
        causes = rng.choice(CAUSES)
        train_ready = {
            "accepted": rng.choice([True, None]),
            "ready_timestamp": rng.choice(EDGE_CASE_TIMES),
        }
        row = stored_row(
            train_number, station, row_type, minute, departure_date=day
        ) | {
            "train_travel_id": f"{rng.getrandbits(160):040x}",
            "operator_short_code": rng.choice(["north", None]),
            "train_cancelled": rng.mostly(False, True, None),
            "station_uic_code": rng.choice([1, 2, None]),
            "commercial_track": rng.mostly("1", "2", "", None),
            "cancelled": rng.mostly(False, True, None, None),
            "actual_time": rng.mostly(
                timestamp_at(minute + delay, day),
                None,
                timestamp_at(minute - 60.01, day),
            ),
            "difference_in_minutes": rng.mostly(delay, None, delay + 1),
            "causes": causes and [cause and (*cause, 1, None) for cause in causes],
            "train_ready": rng.mostly(None, train_ready, {}),
        }
        overrides = rng.choice(
            [
                {"train_number": None},
                {"departure_date": None},
                {"scheduled_time": None},
                {"station_short_code": rng.choice(EDGE_CASE_STATIONS)},
                {"row_type": rng.choice([None, "arrival"])},
                {"commercial_stop": None, "train_stopping": False},
                {"message_timestamp": timestamp_at(250, day)},
            ]
        )
        rows.append(row | rng.mostly({}, overrides))
    return rows


def _previously_reported_rows() -> list[dict]:
    """Build stored rows whose IDs recur in the log: older, newer and some under the wrong day."""
    rows = []
    for i, (station, row_type) in enumerate(
        product(STATIONS[2:], ["ARRIVAL", "DEPARTURE"])
    ):
        key = f"1_{station}_{format_feed_time(timestamp_at(300))}_{row_type}"
        rows.append(
            stored_row(90 + i, station, row_type, 300 - i % 3 * 10_000)
            | {"train_travel_id": sha1(key.encode()).hexdigest()}
            | {"message_timestamp": timestamp_at(i * 400 - 1000)}
        )
    return rows


def _random_reports(rng: _FuzzRandom) -> list[dict]:
    reports = [
        {
            "data_quality_generation_time": timestamp_at(
                rng.choice([0, 1, 2, 7, 8, 20]) * 1440 + hour * 60
            ),
            "total_train_travel_records": rng.choice([0, 100]),
            "missing_values": rng.mostly(
                {"type": rng.choice([0, 1, 2, 9])}, {}, {"type": None}
            ),
            "duplicate_records": rng.randrange(3),
            "anomalies": {rng.choice(["type", "other"]): 1},
        }
        for hour in range(12)
    ]
    return reports + reports[:2]


def write_fuzzed_snapshot(output_dir: Path, seed: int = 1) -> str:
    rng = _FuzzRandom(seed)
    log = _random_log(rng)
    days = [date(2024, 3, 23) + timedelta(offset) for offset in (0, 1, 2, 4, 7, 8)]
    run_rows = [
        row
        for number, day in product(range(1, 15), days)
        for row in _random_run(rng, number, day)
    ]
    return write_snapshot(
        output_dir,
        api_responses=_random_responses(rng),
        train_messages=log,
        landing_zone=_random_landing_rows(rng, log),
        standard_zone=run_rows + _previously_reported_rows(),
        quality_zone=_random_reports(rng),
    )
