"""Test how the jobs call Delta Lake, using Parquet for storage and a mock of the Delta API."""

from __future__ import annotations

import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from railhouse.cli import main
from railhouse.plans.batch import run_batch
from railhouse.schemas import LANDING_SCHEMA, STANDARD_SCHEMA
from railhouse.sources import delta
from railhouse.sources.tables import WriteId
from railhouse.sources.zones import ZonePaths
from tests.builders import append_to_log, log_record, stop, train, collect_sorted


@pytest.fixture
def paths(tmp_path):
    return ZonePaths.under(str(tmp_path), delta=True)


@pytest.fixture
def api(monkeypatch):
    module = Mock()
    module.DeltaTable.isDeltaTable = lambda _, path: Path(path).exists()
    monkeypatch.setitem(sys.modules, "delta.tables", module)
    monkeypatch.setattr(delta, "FORMAT", "parquet")
    return module.DeltaTable


def test_resumed_first_run_creates_zones_without_merge(spark, api, paths, tmp_path):
    log = append_to_log(tmp_path / "log", log_record(0, train(1)))
    write_id = WriteId()
    run_batch(spark, log, paths, write_id, stop_before_merge=True)
    run_batch(spark, log, paths, write_id)
    zones = paths.open(spark)
    assert zones.landing.read().count() == zones.quality.read().count() == 1
    assert (zones.landing.read().schema, zones.standard.read().schema) == (
        LANDING_SCHEMA,
        STANDARD_SCHEMA,
    )
    api.forPath.assert_not_called()


def test_subsequent_run_merges_only_current_batch(spark, api, paths, tmp_path):
    for number in (1, 2):
        run_batch(
            spark,
            append_to_log(tmp_path / str(number), log_record(0, train(number))),
            paths,
        )
    merge = api.forPath().alias().merge
    assert collect_sorted(merge.call_args.args[0], "train_number") == [(2,)]
    assert "stored.day" in str(merge.call_args.args[1])
    assert Path(paths.standard, "day=2024-04-02").is_dir()
    upsert = (
        merge().withSchemaEvolution().whenMatchedUpdateAll().whenNotMatchedInsertAll()
    )
    upsert.execute.assert_called_once()


def test_commands_detect_existing_delta_zones(spark, api, paths, tmp_path):
    journey = train(1, stop("AAA", 300), stop("BBB", 310, "ARRIVAL"))
    append_to_log(tmp_path / "log", log_record(0, journey))
    for command in (
        "run --delta --log @log --zones @",
        "query train_legs --delta --data @ --target @legs",
        "query purge_withdrawn_stops --data @",
        "republish --zones @ --log @refilled",
        "land-missing --delta --zones @ --log @log",
        "compact --zones @ --target @compact",
        "rebuild --zones @",
        "maintain --zones @ --archives @old --keep-landing-from 2025-01-01",
        "maintain --zones @ --archives @old --keep-standard-from 2025-01-01",
    ):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
            == 0
        )
    outputs = ("legs", "compact", "old/landing_zone.delta", "old/standard_zone.delta")
    assert [spark.read.parquet(f"{tmp_path}/{name}").count() for name in outputs] == [
        1,
        1,
        1,
        2,
    ]
    expired = spark.read.parquet(paths.landing).where(
        api.forPath().delete.call_args.args[0]
    )
    assert expired.count() == 1
    api.forPath().alias().merge().whenMatchedDelete().execute.assert_called_once()
    assert not list(tmp_path.glob("*_zone.parquet"))


def test_missing_delta_lake_error_names_required_package(spark, paths, monkeypatch):
    monkeypatch.setitem(sys.modules, "delta.tables", None)
    with pytest.raises(RuntimeError, match="delta-spark"):
        paths.open(spark)
