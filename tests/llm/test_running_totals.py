"""Tests for running totals against a sequential reference, including heavily skewed IDs."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from railhouse.llm.running_totals import with_exclusive_prefix_sum
from tests.llm.corpus import sort_nulls_first, table


@pytest.mark.parametrize(
    "hot_ids", [(), (None,), (1500,), (None, -(2**63)), (7, 2**63 - 1)]
)
def test_totals_are_exact_and_hot_keys_do_not_skew_partitions(
    spark, like_a_cluster, hot_ids
):
    ids = [hot_ids[n % len(hot_ids)] if hot_ids and n % 5 else n for n in range(3000)]
    input_df = table(
        spark, zip(ids, range(3000)), "doc_id bigint, amount bigint"
    ).repartition(5)
    hashed_df = input_df.select("doc_id", F.xxhash64("amount").alias("lot"), "amount")
    totals_df = with_exclusive_prefix_sum(
        hashed_df, "before", F.col("amount"), "doc_id", F.col("lot")
    )
    actual = totals_df.withColumn("task", F.spark_partition_id()).collect()

    assert [row[:3] for row in actual] == sort_nulls_first(
        map(tuple, hashed_df.collect())
    )
    expected = accumulate((row.amount for row in actual[:-1]), initial=0)
    assert [row.before for row in actual] == list(expected)
    assert max(Counter(row.task for row in actual).values()) < len(ids) / 3
