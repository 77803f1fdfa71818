"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import json

import pytest

from railhouse.catalog import discover_queries
from railhouse.cli import main
from railhouse.schemas import RESPONSES_SCHEMA
from railhouse.sources.log import ParquetLog
from railhouse.sources.zones import ZonePaths
from railhouse.streaming.trains import positions_table
from tests.builders import (
    append_to_log,
    timestamp_at,
    log_record,
    stop,
    train,
    collect_sorted,
    write_table,
)

JOURNEY = train(1, stop("AAA", 300), stop("BBB", 310, "ARRIVAL"))


@pytest.fixture
def railhouse(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def test_pipeline_from_api_responses_to_query_output(spark, railhouse, tmp_path):
    metadata = {"fetch_id": 1, "fetched_at": timestamp_at(0), "http_status": 200}
    body = {"response_body": json.dumps([JOURNEY])}
    write_table(tmp_path / "calls" / "1.parquet", [metadata | body], RESPONSES_SCHEMA)
    assert railhouse("publish --responses @calls --log @log") == 0
    assert (
        railhouse("run --log @log --zones @zones --run-id first --stop-before-merge")
        == 0
    )
    assert railhouse("query train_legs --data @zones") == 1
    assert railhouse("run --log @log --zones @zones --run-id first") == 0
    assert railhouse("query train_legs --data @zones --target @legs") == 0
    assert railhouse("query train_legs --data @zones --target @legs") == 1
    legs = spark.read.parquet(str(tmp_path / "legs"))
    assert collect_sorted(legs, "from_station", "to_station", "scheduled_seconds") == [
        ("AAA", "BBB", 600)
    ]


@pytest.mark.parametrize("command", ["catch-up", "follow --until-caught-up"])
def test_checkpointed_commands_process_each_message_exactly_once(
    spark, railhouse, tmp_path, command
):
    for offset in range(2):
        append_to_log(tmp_path / "log", log_record(offset, train(offset)))
        assert (
            railhouse(f"{command} --log @log --zones @zones --checkpoint @progress")
            == 0
        )
    zones = ZonePaths.under(str(tmp_path / "zones")).open(spark)
    assert zones.landing.read().count() == zones.standard.read().count() == 2


def test_maintenance_and_derived_tables(spark, railhouse, tmp_path, capsys):
    append_to_log(tmp_path / "log", log_record(0, JOURNEY))
    for command in (
        "land-missing --log @log --zones @zones",
        "compact --zones @zones --target @compact",
        "quarantine --log @log --zones @zones --target @rejected",
        "rebuild --zones @zones",
        "purge --zones @zones",
        "maintain --zones @zones --archives @archives --keep-landing-from 2024-04-03",
        "star --zones @zones --target @star",
        "timetable --zones @zones --target @timetable",
        "republish --zones @zones --log @refilled",
        "history --log @refilled --target @history",
        "drop-copies --log @refilled --target @distinct --checkpoint @seen --until-caught-up",
        "stream positions --source @distinct --target @live --checkpoint @state --until-caught-up",
    ):
        assert railhouse(command) == 0
    count_sql = (
        "SELECT (SELECT count(*) FROM landing) AS l, count(*) AS s FROM standard"
    )
    assert (
        main(
            ["sql", count_sql, f"--zones={tmp_path}/zones", "--last-day=2024-04-02"],
            spark,
        )
        == 0
    )
    assert "|  0|  2|" in capsys.readouterr().out
    assert ParquetLog(spark, str(tmp_path / "refilled")).read().count() == 1
    positions = positions_table(spark, str(tmp_path / "live")).read()
    assert collect_sorted(positions, "next_station") == [("BBB",)]


def test_list_prints_all_queries(capsys):
    assert main(["list"]) == 0
    query_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(discover_queries())
