"""Tests for sharding: a bijective permutation and balanced, contiguous, reproducible shards."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railhouse.llm import queries
from railhouse.llm.sharding import assign_shards, feistel_permutation, write_shards
from tests.llm.corpus import (
    sort_nulls_first,
    keeps_clashing_columns,
    table,
    collect_sorted,
    with_clashing_columns,
)


def collect_permutation(spark, count: int, seed: int = 0) -> list[int]:
    positions_df = spark.range(count).select(
        feistel_permutation(F.col("id"), count, seed)
    )
    return [position for (position,) in positions_df.collect()]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 101, 10_001])
def test_permutation_is_bijective(spark, count):
    assert sorted(collect_permutation(spark, count)) == list(range(count))


def test_permutation_is_uncorrelated_and_depends_on_seed(spark):
    first = collect_permutation(spark, 10_001)
    second = collect_permutation(spark, 10_001, seed=1)
    for other in (range(10_001), np.roll(first, 1), second):
        assert abs(np.corrcoef(first, other)[0, 1]) < 0.04


def test_permutation_supports_a_trillion_rows(spark):
    count = 10**12 + 1
    tail_df = spark.range(count - 2000, count).select(
        feistel_permutation(F.col("id"), count)
    )
    positions = {position for (position,) in tail_df.collect()}
    assert (
        len(positions) == 2000
        and 0 <= min(positions) < count // 100
        and max(positions) < count
    )


def test_shard_and_slot_follow_permuted_rank(spark, like_a_cluster):
    docs_df = table(spark, [(n**3 - 5000, "same") for n in range(1000)]).repartition(7)
    actual = collect_sorted(
        assign_shards(docs_df, 16).select("doc_id", "slot", "shard")
    )
    assert [row[1:] for row in actual] == [
        divmod(position, 16) for position in collect_permutation(spark, 1000)
    ]


def test_edge_case_rows_get_unique_positions_regardless_of_input_order(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, "b"),
        (1, "b"),
        (2, "x" * 2_000_000),
        (3, None),
    ]
    docs_df = with_clashing_columns(table(spark, rows)).withColumn(
        "shard", F.lit("old")
    )
    actual = assign_shards(docs_df, 3).collect()
    assert sorted(3 * row.slot + row.shard for row in actual) == list(range(7))
    assert sort_nulls_first(row[:2] for row in actual) == sort_nulls_first(
        rows
    ) and keeps_clashing_columns(actual)
    assert collect_sorted(
        assign_shards(docs_df.orderBy(F.desc("text")), 3)
    ) == sort_nulls_first(map(tuple, actual))
    assert assign_shards(table(spark, []), 3).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs_df = table(spark, [(n, str(n)) for n in range(50)])
    write_shards(assign_shards(docs_df, 2), str(tmp_path / "shards"), rows_per_file=10)
    files = sorted((tmp_path / "shards" / "shard=1").glob("part=*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


def test_query_uses_one_shuffle_and_no_python_udfs(spark, usual_data):
    result_df = queries.shuffled_shards(spark, usual_data)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "SinglePartition", "from_json")
    )

    rows = result_df.collect()
    assert sorted(16 * row.slot + row.shard for row in rows) == list(range(len(rows)))
    docs = pq.read_table(f"{usual_data}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    assert {row[:3] for row in rows} == {
        (n, len(t) + 1, zlib.crc32(t)) for n, t in texts.items()
    }
