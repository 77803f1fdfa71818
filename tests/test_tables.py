"""Appends and upserts to Parquet tables are atomic, idempotent and avoid unnecessary rewrites."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railhouse.layout import nullable_struct
from railhouse.operators.merge import incoming, stored, upsert
from railhouse.schemas import DATE, LONG
from railhouse.sources.files import Location
from railhouse.sources.keyed import UNDATED, KeyedTable
from railhouse.sources.tables import AppendTable, MissingTableError, WriteId
from tests.builders import make_df, collect_sorted, write_table

SCHEMA = nullable_struct(id=LONG, date=DATE, value=LONG)
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)

table_contents = st.dictionaries(st.integers(0, 5), st.none() | st.integers(0, 3))


def rows_to_dicts(values):
    return [dict(zip(SCHEMA.names, row)) for row in values]


def rows(spark, *values):
    return make_df(spark, rows_to_dicts(values), SCHEMA)


def create_failing_df(spark):
    value = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    return spark.range(8).select(
        "id", F.lit(MONDAY).alias("date"), value.alias("value")
    )


def create_keyed_table(spark, path):
    return KeyedTable(spark, str(path), SCHEMA, ["id"], F.col("date"))


@pytest.fixture
def keyed(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path / "table")
    table.merge(rows(spark, (1, MONDAY, 1), (2, TUESDAY, 2)), WriteId("first"))
    return table


@given(target=table_contents, source=table_contents)
def test_upsert_matches_dict_update(spark, target, source):
    target_df, source_df = (
        rows(spark, *((k, None, v) for k, v in data.items()))
        for data in (target, source)
    )
    assert collect_sorted(
        upsert(target_df, source_df, ["id"]), "id", "value"
    ) == sorted((target | source).items())

    def should_upsert(key):
        return key not in target or (source[key] or 0) > (target[key] or 0)

    update_condition = F.zeroifnull(incoming("value")) > F.zeroifnull(stored("value"))
    expected = target | {key: source[key] for key in filter(should_upsert, source)}
    assert collect_sorted(
        upsert(target_df, source_df, ["id"], update_condition), "id", "value"
    ) == sorted(expected.items())


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        AppendTable(spark, str(tmp_path / "nothing"), SCHEMA).read()


def test_append_is_idempotent_per_write_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for write_id in (WriteId("a"), WriteId("a"), WriteId("a", 1)):
        table.append(rows(spark, (1, None, None)), write_id)
    assert table.read().count() == 2


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    write_id = WriteId()
    with pytest.raises(Exception, match="made-up failure"):
        table.append(create_failing_df(spark), write_id)
    assert not table.exists()
    table.append(rows(spark, (1, None, 1)), write_id)
    assert collect_sorted(table.read()) == [(1, None, 1)]


def test_write_id_rejects_path_traversal():
    with pytest.raises(ValueError, match="folder name"):
        WriteId("../elsewhere")


def test_only_one_concurrent_writer_commits(spark, tmp_path):
    target = Location(spark, str(tmp_path / "target"))
    with pytest.raises(
        Exception, match="already exists"
    ), target.staged() as slow_staging:
        (slow_staging / "note").write_note("slow")
        with target.staged() as quick_staging:
            (quick_staging / "note").write_note("quick")
    assert (target / "note").read_note() == "quick"


def test_merge_rewrites_only_affected_partitions(spark, keyed):
    monday_files = keyed.read_stored(["2024-04-01"]).inputFiles()
    keyed.merge(rows(spark, (2, TUESDAY, None), (3, None, 3)), WriteId())
    assert collect_sorted(keyed.read()) == [
        (1, MONDAY, 1),
        (2, TUESDAY, None),
        (3, None, 3),
    ]
    assert keyed.untouched_days() == ["2024-04-01"]
    assert collect_sorted(keyed.read_stored(), "day") == [
        (UNDATED,),
        (MONDAY,),
        (TUESDAY,),
    ]
    assert keyed.read_stored(["2024-04-01"]).inputFiles() == monday_files


def test_replayed_merge_does_not_overwrite_later_merge(spark, keyed):
    keyed.merge(rows(spark, (1, MONDAY, 9)), WriteId("second"))
    keyed.merge(rows(spark, (1, MONDAY, 1)), WriteId("first"))
    assert collect_sorted(keyed.read(), "id", "value") == [(1, 9), (2, 2)]


def test_failed_merge_preserves_existing_rows(spark, keyed):
    with pytest.raises(Exception, match="made-up failure"):
        keyed.merge(create_failing_df(spark), WriteId())
    assert collect_sorted(keyed.read()) == [(1, MONDAY, 1), (2, TUESDAY, 2)]


def test_reader_keeps_snapshot_when_delete_empties_partition(spark, keyed):
    snapshot_df = keyed.read()
    keyed.delete(rows(spark, (1, MONDAY, None)), WriteId())
    assert collect_sorted(keyed.read(), "id") == [(2,)]
    assert collect_sorted(snapshot_df, "id") == [(1,), (2,)]


def test_replace_rejects_rows_outside_target_partitions(spark, keyed):
    with pytest.raises(ValueError, match="2024-04-02"):
        keyed.replace(rows(spark, (5, TUESDAY, 5)), WriteId(), ["2024-04-01"])


def test_far_past_and_future_dates_are_partitioned_correctly(spark, keyed):
    keyed.merge(
        rows(spark, (7, date(1924, 4, 1), 7), (8, date(9024, 4, 1), 8)), WriteId()
    )
    assert all(
        row_date == partition_date
        for row_date, partition_date in collect_sorted(
            keyed.read_stored(), "date", "day"
        )
    )
    assert keyed.read().count() == 4


def test_reads_single_parquet_file_as_table(spark, tmp_path):
    path = write_table(
        tmp_path / "one.parquet", rows_to_dicts([(1, MONDAY, 1)]), SCHEMA
    )
    assert collect_sorted(create_keyed_table(spark, path).read()) == [(1, MONDAY, 1)]


@pytest.mark.parametrize("in_place", [True, False])
def test_seed_file_is_copied_once_and_never_reread(spark, tmp_path, in_place):
    seed_path = tmp_path / ("table" if in_place else "elsewhere") / "old.parquet"
    write_table(
        seed_path, rows_to_dicts([(1, MONDAY, 1), (2, MONDAY, 2), (3, None, 3)]), SCHEMA
    )
    original_bytes = seed_path.read_bytes()
    table = create_keyed_table(spark, tmp_path / "table")
    if not in_place:
        table.start_from(str(seed_path))
    table.merge(rows(spark, (1, TUESDAY, 10)), WriteId())
    assert seed_path.read_bytes() == original_bytes
    # Deliberately corrupt the seed file so that any later read of it fails.
    seed_path.write_bytes(b"no Parquet")
    table.merge(rows(spark, (2, MONDAY, 20), (3, TUESDAY, 30)), WriteId())
    assert collect_sorted(table.read()) == [
        (1, TUESDAY, 10),
        (2, MONDAY, 20),
        (3, TUESDAY, 30),
    ]
    table.replace(rows(spark, (4, MONDAY, 4)), WriteId())
    assert collect_sorted(table.read()) == [(4, MONDAY, 4)]


def test_first_merge_joins_only_affected_seed_partitions(spark, tmp_path):
    seed_rows = rows_to_dicts([(1, MONDAY, 1), (2, TUESDAY, 2), (3, None, 3)])
    write_table(tmp_path / "table" / "old.parquet", seed_rows, SCHEMA)
    table = create_keyed_table(spark, tmp_path / "table")
    table.merge(rows(spark, (2, TUESDAY, 20), (3, TUESDAY, 30)), WriteId())
    assert collect_sorted(table.read()) == [
        (1, MONDAY, 1),
        (2, TUESDAY, 20),
        (3, TUESDAY, 30),
    ]
    assert table.untouched_days() == ["2024-04-01"]


@pytest.mark.parametrize("late", [[], [(4, MONDAY, 1)]])
def test_taking_out_deletes_only_yielded_rows(spark, keyed, late):
    keyed.merge(rows(spark, (3, MONDAY, None)), WriteId())
    with keyed.taking_out(F.col("value") == 1, WriteId()) as to_delete_df:
        if late:
            keyed.merge(rows(spark, *late), WriteId())
        assert collect_sorted(to_delete_df, "id") == [(1,)]
    assert collect_sorted(keyed.read()) == [(2, TUESDAY, 2), (3, MONDAY, None), *late]
