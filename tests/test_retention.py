"""Expired rows are archived exactly once, even if the job fails midway. Test data is synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from railhouse.plans.batch import run_batch
from railhouse.plans.retention import archive_table, maintain
from railhouse.sources.keyed import KeyedTable
from railhouse.sources.zones import ZonePaths
from tests.builders import (
    DAY,
    append_to_log,
    timestamp_at,
    log_record,
    train,
    collect_sorted,
)
from tests.failures import InjectedFailure, failing_commit

CUTOFFS = {"landing": DAY, "standard": DAY}


@pytest.fixture
def paths(spark, tmp_path):
    """Load zones with a duplicated message just before the cutoff and one at it, skipping the merge."""
    zones = ZonePaths.under(str(tmp_path / "zones"))
    records = (
        log_record(0, train(1), -1),
        log_record(1, train(1), -1),
        log_record(2, train(2), 0),
    )
    run_batch(
        spark, append_to_log(tmp_path / "log", *records), zones, stop_before_merge=True
    )
    return zones


@pytest.fixture
def archives(tmp_path):
    return ZonePaths.under(str(tmp_path / "archives"))


def retained_and_archived_times(spark, paths, archives, zone):
    tables = getattr(paths.open(spark), zone), archive_table(spark, archives, zone)
    return [
        [time for (time,) in collect_sorted(table.read(), "message_timestamp")]
        for table in tables
    ]


def test_archives_exactly_once_after_failure_at_each_write(spark, paths, archives):
    standard_delete_path = f"{paths.standard}/version=0000000004"
    for failure_path in (archives.landing, paths.landing, standard_delete_path):
        with failing_commit(failure_path), pytest.raises(InjectedFailure):
            maintain(spark, paths, archives, CUTOFFS)
    for _ in range(2):
        maintain(spark, paths, archives, CUTOFFS)
        assert retained_and_archived_times(spark, paths, archives, "landing") == [
            [timestamp_at(0)],
            [timestamp_at(-1)] * 2,
        ]
        assert retained_and_archived_times(spark, paths, archives, "standard") == [
            [timestamp_at(0)],
            [timestamp_at(-1)],
        ]


def test_late_arriving_message_is_retained_until_archived(
    spark, paths, archives, tmp_path
):
    maintain(spark, paths, archives, {"landing": DAY})
    late_log = append_to_log(tmp_path / "late", log_record(3, train(3), -1))
    run_batch(spark, late_log, paths, stop_before_merge=True)
    assert retained_and_archived_times(spark, paths, archives, "landing") == [
        [timestamp_at(-1), timestamp_at(0)],
        [timestamp_at(-1)] * 2,
    ]
    maintain(spark, paths, archives, {"landing": DAY})
    assert retained_and_archived_times(spark, paths, archives, "landing") == [
        [timestamp_at(0)],
        [timestamp_at(-1)] * 3,
    ]
    assert collect_sorted(paths.open(spark).standard.read(), "train_number") == [
        (1,),
        (2,),
        (3,),
    ]


def test_archived_stops_are_deleted_without_a_join(spark, paths, archives, capsys):
    with patch.object(
        KeyedTable, "_store", autospec=True, side_effect=KeyedTable._store
    ) as store_spy:
        maintain(spark, paths, archives, {"standard": DAY})
    retained_df = store_spy.call_args.args[2]
    retained_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert retained_and_archived_times(spark, paths, archives, "standard") == [
        [timestamp_at(0)],
        [timestamp_at(-1)],
    ]


def test_stops_are_retained_when_archive_write_fails(spark, paths, archives):
    with failing_commit(archives.standard), pytest.raises(InjectedFailure):
        maintain(spark, paths, archives, {"standard": DAY})
    assert collect_sorted(paths.open(spark).standard.read(), "train_number") == [
        (1,),
        (2,),
    ]
