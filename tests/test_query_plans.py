"""Test physical plan properties that query results on small datasets cannot reveal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from railhouse.catalog import discover_queries
from railhouse.functions.times import DateRange
from railhouse.operators import skew
from railhouse.operators.messages import stop_rows
from railhouse.operators.skew import measured
from railhouse.operators.standardize import standard_rows
from railhouse.plans.analyst import run_sql
from railhouse.plans.batch import read_landed_messages, merge_with_actions, run_batch
from railhouse.plans.incremental import run_daily_backfill
from railhouse.sources.keyed import KeyedTable
from railhouse.sources.log import OffsetRange, ParquetLog
from railhouse.sources.snapshot import Snapshot
from railhouse.sources.tables import WriteId
from railhouse.sources.zones import ZonePaths
from tests.builders import (
    DAY,
    append_to_log,
    timestamp_at,
    log_record,
    messages,
    stop,
    train,
    collect_sorted,
)

QUERIES = discover_queries()


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "5000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def columns_read(plan_text):
    return set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1])
    )


@pytest.mark.parametrize(
    "name",
    [
        "flatten_stop_rows",
        "missing_value_profile",
        "quality_by_day_and_operator",
        "timestamp_format_errors",
        "repair_entry_errors",
        "latest_train_messages",
        "approx_hot_keys",
    ],
)
def test_log_is_scanned_and_parsed_once(spark, usual_data, plan, name):
    plan_text = plan(QUERIES[name](spark, usual_data))
    assert plan_text.count("FileScan") == 1
    assert sum("from_json" in line for line in plan_text.splitlines()) == 1


def test_parser_prunes_unused_fields(spark, usual_data, plan):
    plan_text = plan(QUERIES["duplicate_key_groups"](spark, usual_data))
    assert "scheduledTime" in plan_text and "actualTime" not in plan_text


def test_partial_deduplication_runs_before_shuffle(spark, usual_data, plan):
    plan_text = plan(standard_rows(stop_rows(Snapshot(spark, usual_data).messages())))
    assert re.search(
        r"Exchange hashpartitioning\(_key.*\n.*WindowGroupLimit.*Partial", plan_text
    )


@pytest.mark.parametrize("name", ["train_run_summary", "train_legs"])
def test_route_queries_trigger_no_jobs_during_planning(spark, usual_data, name):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", name)
    QUERIES[name](spark, usual_data)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.range(1).collect()
    assert tracker.getJobIdsForGroup(name) == []


def test_date_range_prunes_partitions(spark, tmp_path, plan):
    records = (
        log_record(n, train(n, stop(minute=1440 * n)), 1440 * n) for n in range(3)
    )
    paths = ZonePaths.under(str(tmp_path))
    run_batch(spark, append_to_log(tmp_path / "log", *records), paths)
    for zone in ("landing", "standard"):
        df = run_sql(
            spark, paths, f"SELECT message_timestamp FROM {zone}", DateRange(DAY, DAY)
        )
        assert re.search(rf"PartitionFilters: \[[^\]]*day#\d+ <= {DAY}", plan(df))
        assert collect_sorted(df) == [(timestamp_at(0),)]


def test_standard_zone_scan_uses_predicate_pushdown_and_column_pruning(
    spark, usual_data, plan
):
    plan_text = plan(QUERIES["station_punctuality_daily"](spark, usual_data))
    assert "EqualTo(row_type,ARRIVAL)" in plan_text
    assert len(columns_read(plan_text)) == 7


def test_timestamp_and_offset_filters_are_pushed_down_to_log(spark, usual_data, plan):
    boards_plan = plan(QUERIES["departure_boards_as_of"](spark, usual_data))
    assert "LessThanOrEqual(message_timestamp" in boards_plan
    range_df = ParquetLog(spark, Snapshot(spark, usual_data).log_path).read(
        OffsetRange({0: 5})
    )
    assert "GreaterThanOrEqual(msg_offset,5)" in plan(range_df)


def test_broadcast_requires_small_row_count_and_row_width(spark, plan, like_a_cluster):
    def explain_join(row_count, width):
        lookup_df = spark.range(row_count).withColumn(
            "text", F.repeat(F.lit("x"), width)
        )
        return plan(spark.range(9).join(measured(lookup_df), "id"))

    assert "Broadcast" in explain_join(100, 10)
    assert "Broadcast" not in explain_join(2_000_000, 10)
    assert "Broadcast" not in explain_join(100, 2**20)


def test_merge_does_not_broadcast_keys_above_threshold(
    spark, tmp_path, plan, monkeypatch
):
    standard = ZonePaths.under(str(tmp_path)).open(spark).standard
    merge_with_actions(messages(spark, train(1)), standard, WriteId())
    original_store, plans = KeyedTable._store, []

    def store_and_explain(table, version, df, *args):
        plans.append(plan(df))
        return original_store(table, version, df, *args)

    monkeypatch.setattr(KeyedTable, "_store", store_and_explain)
    monkeypatch.setattr(skew, "KEY_BROADCAST_BYTES", 1, raising=False)
    actions_df = merge_with_actions(
        messages(spark, train(1), train(2)), standard, WriteId()
    )
    for plan_text in (*plans, plan(actions_df)):
        assert "SortMergeJoin" in plan_text and "Broadcast" not in plan_text
    assert collect_sorted(actions_df, "merge_action") == [("inserted",), ("unchanged",)]


def test_messages_landed_by_one_task_are_read_in_multiple_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2m")
    # Synthetic 6 kB payloads that compress poorly.
    payload = F.concat(
        *(F.sha2(F.concat(F.lit(f"{n}-"), "id"), 512) for n in range(48))
    )
    df = spark.range(8000, numPartitions=1).select(
        F.lit("2024-04-02").cast("timestamp_ntz").alias("message_timestamp"),
        payload.alias("json_value"),
    )
    landing = ZonePaths.under(str(tmp_path)).open(spark).landing
    write_id = WriteId()
    landing.append(df, write_id)
    counts_df = (
        read_landed_messages(landing, write_id).groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [count for (count,) in collect_sorted(counts_df, "count")]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 2000


def test_run_metrics_scan_only_messages_from_that_run(spark, tmp_path, plan):
    records = (log_record(n, train(1), 1440 * n) for n in range(3))
    log_path = append_to_log(tmp_path / "log", *records)
    paths = ZonePaths.under(str(tmp_path))
    metrics_df = run_daily_backfill(spark, log_path, paths, str(tmp_path / "progress"))
    assert (
        sum("landing_zone" in line for line in plan(metrics_df).splitlines()) == 2 * 3
    )
    counts = collect_sorted(
        metrics_df, "messages", "inserted", "replaced", "standard_rows"
    )
    assert counts == [(1, 0, 1, 1), (1, 0, 1, 1), (1, 1, 0, 1)]
