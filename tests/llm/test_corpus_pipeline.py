"""End-to-end tests of the five-stage pipeline on a synthetic corpus with one case per stage."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from railhouse.scratch import materialize_as_table
from tests.llm.corpus import (
    SOURCED_TEXTS_SCHEMA,
    make_junk,
    keeps_clashing_columns,
    make_prose,
    table,
    with_clashing_columns,
)

BENCHMARK_ITEM = make_prose(5000, 30)
CLEAN_DOCS = [
    (n, make_prose(n, 100), ("big", "big", "big", "a", None)[n % 5]) for n in range(150)
]
JUNK_DOCS = [(n, make_junk(n, 100), "big") for n in range(200, 260)]
LONG_DOC = (303, make_prose(303, 99_000), "z")
EDGE_CASE_DOCS = [
    (300, None, "a"),
    (301, "", None),
    (None, make_prose(302, 100), "a"),
    LONG_DOC,
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, CLEAN_DOCS[1][1], "a"),
    (401, CLEAN_DOCS[2][1] + " Bade figo.", "a"),
]
CONTAMINATED_DOC = (
    500,
    f"{make_prose(500, 40)} {BENCHMARK_ITEM} {make_prose(501, 30)}",
    "big",
)


def write_corpus_inputs(
    spark, data_dir, docs: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    docs_df = with_clashing_columns(table(spark, docs, SOURCED_TEXTS_SCHEMA))
    tables = {
        "documents": docs_df.withColumn("slot", F.lit("")),
        "labels": table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": table(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_columns(spark, tmp_path):
    labels = [(row[0], 1) for row in CLEAN_DOCS + EDGE_CASE_DOCS] + [
        (row[0], 0) for row in JUNK_DOCS
    ]
    rows = [*CLEAN_DOCS, *JUNK_DOCS, *EDGE_CASE_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC]
    data_dir = write_corpus_inputs(spark, tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])
    input_df = docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    id_counts = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, data_dir))
        output_rows = docs_df.collect()
        assert keeps_clashing_columns(output_rows)
        id_counts.append(Counter(row.doc_id for row in output_rows))

    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert (raw - filtered).keys() - {row[0] for row in EDGE_CASE_DOCS} == {
        row[0] for row in JUNK_DOCS
    }
    assert filtered - deduplicated == {0: 1, 400: 1, 401: 1}
    assert deduplicated - decontaminated == {500: 1}
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 3
    assert all(mixed[doc_id] == 3 for doc_id, _, source in CLEAN_DOCS if source == "a")
    assert sharded == mixed
    assert sorted(16 * row.slot + row.shard for row in output_rows) == list(
        range(mixed.total())
    )


def test_edge_case_rows_pass_through_all_stages_without_labels(spark, tmp_path):
    rows = [*EDGE_CASE_DOCS, (304, "one word", None)]
    result_df = corpus_pipeline.run(
        spark, write_corpus_inputs(spark, tmp_path, rows, [], [])
    )
    assert {300, 301, None, 304} <= {row.doc_id for row in result_df.collect()}


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_inputs(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
