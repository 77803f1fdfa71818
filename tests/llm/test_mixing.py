"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from railhouse.llm import queries
from railhouse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    SOURCED_TEXTS_SCHEMA,
    keeps_clashing_columns,
    split_words,
    table,
    collect_sorted,
    with_clashing_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


def assert_sources_meet_their_targets(rows) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    for docs in by_source.values():
        rate = docs[0].target / docs[0].source_size
        assert {row.copies for row in docs} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in docs) - rate * len(docs)) < 1
        sampled_size = sum(row.copies * row.size for row in docs)
        assert abs(sampled_size - docs[0].target) < max(row.size for row in docs)


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["B", "a10", "a2", "\uffff", "😀", None]
    docs_df = table(
        spark,
        [(n, "", source) for n, source in enumerate(sources * 2)],
        SOURCED_TEXTS_SCHEMA,
    )
    assert dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == dict(
        zip(sources, (5, 2, 1) * 2)
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 2, "b": 10, "c": 48, "d": 40}
    docs_df = table(
        spark,
        [(n, "w " * n, source) for source, n in sizes.items()],
        SOURCED_TEXTS_SCHEMA,
    )
    weights_df = table(spark, zip("abcd", (6.0, 2.0, 1.0, 1.0)), WEIGHTS_SCHEMA)
    # Targets start at 60, 20, 10, 10. Capping a gives 6, 47, 23.5, 23.5, so b is capped too.
    targets = {
        row.source: row.target for row in plan_mix(docs_df, weights_df).collect()
    }
    assert targets == pytest.approx({"a": 6, "b": 30, "c": 32, "d": 32})


def test_sampling_a_large_source_is_independent_of_partitioning(
    spark, configure, like_a_cluster
):
    rows = [
        (n, "w " * (1 + n * n % 97), "hot" if n % 4 else f"s{n % 3}")
        for n in range(3000)
    ]
    docs_df = table(spark, rows, SOURCED_TEXTS_SCHEMA)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_df = plan_mix(docs_df, weights_df)
    assert_sources_meet_their_targets(plan_df.collect())
    baseline = collect_sorted(plan_df)
    assert collect_sorted(plan_mix(docs_df, weights_df, seed=1)) != baseline
    configure("spark.sql.shuffle.partitions", "3")
    assert collect_sorted(plan_mix(docs_df.repartition(5), weights_df)) == baseline


def test_edge_case_rows_are_emitted_as_planned(spark):
    rows = [
        (1, "a\tb\xa0c\nd", "twice"),
        (1, "a\tb\xa0c\nd", "twice"),
        (None, "one", None),
        (2, None, None),
        (3, " ", "blank"),
        (4, "w " * 400_000, "unweighted"),
    ]
    docs_df = with_clashing_columns(table(spark, rows, SOURCED_TEXTS_SCHEMA))
    weights = [
        ("twice", 1.0),
        (None, 1.0),
        ("blank", 1.0),
        ("absent", 1.0),
        ("unweighted", None),
    ]
    plan_df = plan_mix(docs_df, table(spark, weights, WEIGHTS_SCHEMA))
    assert collect_sorted(plan_df.select("doc_id", "size", "target", "copies")) == [
        (None, 1, 3, 3),
        (1, 6, 18, 3),
        (2, 0, 3, 3),
        (3, 0, 0, 0),
        (4, 400_000, 0, 0),
    ]
    mixed_df = apply_mix(docs_df, plan_df)
    output_rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and keeps_clashing_columns(output_rows)
    assert Counter(row.doc_id for row in output_rows) == {1: 6, None: 3, 2: 3}


def test_empty_input(spark):
    docs_df = table(spark, [], SOURCED_TEXTS_SCHEMA)
    assert (
        apply_mix(
            docs_df, plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
        ).collect()
        == []
    )


def test_query_allocates_full_word_budget_and_meets_source_targets(spark, usual_data):
    docs = pq.read_table(f"{usual_data}/documents.parquet").to_pylist()
    sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    rows = queries.source_mix(spark, usual_data).collect()
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert_sources_meet_their_targets(rows)
