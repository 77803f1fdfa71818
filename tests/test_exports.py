"""Test the stored output of the star schema and passenger timetable exports."""

from __future__ import annotations

from datetime import timedelta

from railhouse.catalog import load_sql
from railhouse.plans.star import (
    DIMENSIONS,
    FACT_TABLE,
    UNKNOWN_MEMBER_KEY,
    read_star,
    write_star,
)
from railhouse.plans.timetable import read_timetable, write_timetable
from railhouse.schemas import STANDARD_SCHEMA
from railhouse.sources.snapshot import Snapshot
from tests.builders import DAY, make_df, stored_row, collect_sorted
from tests.comparison import assert_matches_sql


def test_each_fact_joins_to_one_dimension_member_with_conformed_values(
    spark, any_data, tmp_path
):
    path = str(tmp_path / "star")
    write_star(Snapshot(spark, any_data).standard(), path)
    denormalized = read_star(spark, path).drop(
        *(dimension.key for dimension in DIMENSIONS)
    )
    assert_matches_sql(denormalized, load_sql("stops_with_agreed_values"), any_data)

    facts = spark.read.parquet(f"{path}/{FACT_TABLE}")
    for dimension in DIMENSIONS:
        dimension_rows = collect_sorted(
            spark.read.parquet(f"{path}/dim_{dimension.name}")
        )
        members = {row[0]: row[1:] for row in dimension_rows}
        assert len(set(members.values())) == len(members) and set(
            members[UNKNOWN_MEMBER_KEY]
        ) == {None}
        assert {key for (key,) in collect_sorted(facts, dimension.key)} | {
            UNKNOWN_MEMBER_KEY
        } == members.keys()
        assert not {*dimension.identity, *dimension.values} & set(facts.columns)


def test_groups_runs_with_identical_stops_into_one_trip_across_midnight(
    spark, tmp_path
):
    days = [DAY + timedelta(n) for n in range(4)]

    def make_run(day, last_minute):
        stops = [
            ("A", "DEPARTURE", -0.01),
            ("B", "ARRIVAL", 10),
            ("B", "DEPARTURE", 12),
        ]
        for stop in [*stops, ("A", "ARRIVAL", last_minute)]:
            yield stored_row(1, *stop, departure_date=day, cancelled=day == DAY)
        yield stored_row(
            1, "PASSED", "ARRIVAL", 11, departure_date=day, commercial_stop=None
        )

    rows = [
        *make_run(days[0], 1500),
        *make_run(days[1], 1501),
        *make_run(days[2], 1500),
    ]
    rows.append(stored_row(1, "ONLY", "ARRIVAL", 0, departure_date=days[3]))
    path = str(tmp_path / "timetable")
    write_timetable(make_df(spark, rows, STANDARD_SCHEMA), path)
    assert collect_sorted(spark.read.parquet(f"{path}/trips")) == [
        (1, days[0], 3),
        (1, days[1], 3),
    ]
    assert [row[2:] for row in collect_sorted(read_timetable(spark, path))[:3]] == [
        (1, "A", -1, -1, "2024-04-02,2024-04-04"),
        (2, "B", 600, 720, "2024-04-02,2024-04-04"),
        (3, "A", 90_000, 90_000, "2024-04-02,2024-04-04"),
    ]
