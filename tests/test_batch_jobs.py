"""Test the zone contents written by batch jobs, including after failures and reruns.

All messages, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from hashlib import sha1
from pathlib import Path

import pytest

from railhouse.plans import batch, maintenance
from railhouse.plans.incremental import Progress, run_incremental
from railhouse.quality.report import report_to_counts
from railhouse.quality.zone_checks import summarize_zones_by_day, find_unmerged_stops
from railhouse.schemas import QUALITY_SCHEMA, STANDARD_SCHEMA
from railhouse.sources.files import Location
from railhouse.sources.tables import MissingTableError, WriteId
from railhouse.sources.zones import ZonePaths, landing_table
from tests.builders import (
    append_to_log,
    timestamp_at,
    log_record,
    messages,
    stop,
    stored_row,
    train,
    collect_sorted,
    write_table,
)
from tests.failures import InjectedFailure, failing_commit


@pytest.fixture
def paths(tmp_path):
    return ZonePaths.under(str(tmp_path / "zones"))


@pytest.fixture
def zones(spark, paths):
    return paths.open(spark)


@pytest.fixture
def log(tmp_path):
    """Create a log of three messages that yield four stop rows and three distinct IDs."""
    return append_to_log(
        tmp_path / "log",
        log_record(
            0, train(1, stop("AAA", commercialTrack="1"), stop("BBB")), minute=10
        ),
        log_record(1, train(1, stop("AAA", commercialTrack="2")), minute=20),
        log_record(2, "broken", minute=30),
    )


def zone_row_counts(zones):
    return [
        zone.read_or_empty().count()
        for zone in (zones.landing, zones.quality, zones.standard)
    ]


def get_stored_track(zones):
    return (
        zones.standard.read()
        .where("station_short_code = 'AAA'")
        .first()
        .commercial_track
    )


def test_rerun_appends_to_landing_and_quality_but_leaves_standard_unchanged(
    spark, log, paths, zones
):
    batch.run_batch(spark, log, paths)
    first_run_rows = collect_sorted(zones.standard.read())
    assert zone_row_counts(zones) == [3, 1, 3]
    batch.run_batch(spark, log, paths)
    assert zone_row_counts(zones) == [6, 2, 3]
    assert collect_sorted(zones.standard.read()) == first_run_rows
    assert zones.standard.read().schema == STANDARD_SCHEMA


def test_stored_quality_report_uses_historical_labels(spark, log, paths, zones):
    batch.run_batch(spark, log, paths)
    report = zones.quality.read().first()
    assert zones.quality.read().schema == QUALITY_SCHEMA
    assert report.data_quality_generation_time is not None
    assert (report.total_train_travel_records, report.duplicate_records) == (4, 1)
    assert report.missing_values == dict.fromkeys(
        ["trainNumber", "departureDate", "scheduledTime", "stationShortCode", "type"], 1
    )
    assert report.anomalies == {
        "departureTime_format_errors": 0,
        "arrivalTime_format_errors": 0,
    }


@pytest.mark.parametrize(
    ("zone", "left"),
    [("landing", [0, 0, 0]), ("quality", [3, 0, 0]), ("standard", [3, 1, 0])],
)
def test_run_resumes_after_failure_at_any_write(spark, log, paths, zones, zone, left):
    write_id = WriteId()
    with failing_commit(getattr(paths, zone)), pytest.raises(InjectedFailure):
        batch.run_batch(spark, log, paths, write_id)
    assert zone_row_counts(zones) == left
    batch.run_batch(spark, log, paths, write_id)
    assert zone_row_counts(zones) == [3, 1, 3]


def test_resumed_run_ignores_new_log_records(spark, log, paths, zones, tmp_path):
    write_id = WriteId()
    batch.run_batch(spark, log, paths, write_id, stop_before_merge=True)
    assert (
        find_unmerged_stops(
            zones.landing.read(), zones.standard.read_or_empty()
        ).count()
        == 3
    )
    append_to_log(tmp_path / "log", log_record(3, train(2)))
    batch.run_batch(spark, log, paths, write_id)
    assert zone_row_counts(zones) == [3, 1, 3]
    assert find_unmerged_stops(zones.landing.read(), zones.standard.read()).isEmpty()


@pytest.mark.parametrize(("only_if_newer", "expected"), [(False, "old"), (True, "2")])
@pytest.mark.parametrize("minute", [5, 20])
def test_stale_message_overwrites_unless_only_if_newer_is_set(
    spark, log, paths, zones, tmp_path, minute, only_if_newer, expected
):
    batch.run_batch(spark, log, paths)
    replayed = log_record(9, train(1, stop("AAA", commercialTrack="old")), minute)
    other_log = append_to_log(tmp_path / "other", replayed)
    batch.run_batch(spark, other_log, paths, only_if_newer=only_if_newer)
    assert get_stored_track(zones) == expected


def test_merge_reports_action_per_id(spark, zones):
    def merge(*stops):
        log = messages(spark, train(1, *stops))
        result = batch.merge_with_actions(log, zones.standard, WriteId())
        return [action for (action,) in collect_sorted(result, "merge_action")]

    assert merge(stop("AAA"), stop("BBB"), stop("CCC")) == ["inserted"] * 3
    actions = merge(stop("AAA"), stop("BBB", causes=[]), stop("DDD"))
    assert actions == ["inserted", "unchanged", "updated"]


def test_later_merge_matches_legacy_rows_with_fields_inconsistent_with_id(
    spark, log, paths, zones
):
    def make_legacy_row(station, **fields):
        key = f"7_{station}_2024-04-02T05:00:00.000Z_DEPARTURE".encode()
        fields["train_travel_id"] = sha1(key).hexdigest()
        return stored_row(7, station, "DEPARTURE", 300, **fields)

    rows = (
        make_legacy_row("A"),
        make_legacy_row("B", scheduled_time=None),
        make_legacy_row("C", scheduled_time=timestamp_at(9000)),
    )
    write_table(Path(paths.standard, "old.parquet"), rows, STANDARD_SCHEMA)
    batch.run_batch(spark, log, paths)
    updates = messages(spark, train(7, stop("A"), stop("B"), stop("C")))
    batch.merge_latest(updates, zones.standard, WriteId())
    stored = zones.standard.read().where("train_number = 7")
    assert collect_sorted(stored, "station_short_code", "train_version") == [
        ("A", 1),
        ("B", 1),
        ("C", 1),
    ]


def test_incremental_runs_process_each_message_exactly_once(
    spark, log, paths, zones, tmp_path
):
    checkpoint_path = str(tmp_path / "progress")
    with failing_commit(paths.standard), pytest.raises(InjectedFailure):
        run_incremental(spark, log, paths, checkpoint_path)
    assert Progress.load_or_begin(Location(spark, checkpoint_path)).next_offsets == {}

    append_to_log(
        tmp_path / "log", log_record(3, train(2)), log_record(0, train(3), partition=4)
    )
    assert [
        run_incremental(spark, log, paths, checkpoint_path).count() for _ in range(3)
    ] == [3, 2, 0]
    assert Progress.load_or_begin(Location(spark, checkpoint_path)).next_offsets == {
        0: 4,
        4: 1,
    }
    assert zone_row_counts(zones) == [5, 3, 5]
    totals = collect_sorted(
        report_to_counts(zones.quality.read()), "total_train_travel_records"
    )
    assert totals == [(0,), (2,), (4,)]


def test_landing_backfill_appends_only_missing_copies(
    spark, log, paths, zones, tmp_path
):
    assert maintenance.land_missing(spark, log, paths).count() == 3
    append_to_log(
        tmp_path / "log", log_record(3, "broken", minute=30), log_record(4, None)
    )
    landed = maintenance.land_missing(spark, log, paths)
    assert collect_sorted(landed) == [
        (timestamp_at(0), None),
        (timestamp_at(30), "broken"),
    ]
    assert maintenance.land_missing(spark, log, paths).isEmpty()


def test_compaction_writes_landing_zone_partitioned_by_day(
    spark, log, paths, zones, tmp_path
):
    for _ in range(2):
        batch.run_batch(spark, log, paths, stop_before_merge=True)
    target = tmp_path / "compact"
    compacted = maintenance.compact_landing(spark, paths, str(target))
    assert collect_sorted(compacted, "copies") == [(2,)] * 3
    assert (target / "message_day=2024-04-02").is_dir()
    assert (
        collect_sorted(landing_table(spark, str(target)).read())
        == collect_sorted(zones.landing.read())[::2]
    )
    with pytest.raises(FileExistsError):
        maintenance.compact_landing(spark, paths, str(target))


def test_purge_deletes_withdrawn_stops_and_rebuild_restores_them(
    spark, log, paths, zones
):
    batch.run_batch(spark, log, paths)
    merged = zones.standard.read()
    withdrawn = maintenance.purge_withdrawn(spark, paths)
    assert collect_sorted(withdrawn, "station_short_code", "current_message") == [
        ("BBB", timestamp_at(20))
    ]
    assert collect_sorted(zones.standard.read()) == collect_sorted(
        merged.where("!(station_short_code <=> 'BBB')")
    )
    assert maintenance.purge_withdrawn(spark, paths).isEmpty()
    maintenance.rebuild_standard(spark, paths)
    assert collect_sorted(zones.standard.read()) == collect_sorted(merged)


def test_quarantines_only_invalid_rows_of_message(spark, paths, zones, tmp_path):
    message = train(1, stop("AAA"), stop("BBB", kind=None, scheduledTime="soon"))
    log = append_to_log(tmp_path / "log", log_record(0, message))
    quarantine_path = str(tmp_path / "bad")
    rejected = maintenance.standardize_with_quarantine(
        spark, log, paths, quarantine_path
    )
    assert collect_sorted(rejected, "scheduled_time", "reasons") == [
        ("soon", "missing_row_type,bad_scheduled_time")
    ]
    assert collect_sorted(zones.standard.read(), "station_short_code") == [("AAA",)]


def test_reading_missing_zone_raises(spark, log, paths, zones):
    batch.run_batch(spark, log, paths, stop_before_merge=True)
    with pytest.raises(MissingTableError, match="standard"):
        summarize_zones_by_day(zones)
