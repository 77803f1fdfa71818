"""Tests for benchmark decontamination. All questions in this file are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from railhouse.llm import decontamination, queries
from railhouse.llm.decontamination import drop_contaminated, find_leaks
from railhouse.llm.templates import Canonicaliser
from railhouse.operators import skew
from tests.llm.corpus import (
    sort_nulls_first,
    keeps_clashing_columns,
    make_prose,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and meets {3} there. Then {4} carries the basket for {5} {6} "
    "while {7} rests. How many {8} does {9} walk more than {10}?"
)


def make_question(
    name_a: str, name_b: str, distance_a: str, distance_b: str, unit: str
) -> str:
    return QUESTION_TEMPLATE.format(
        name_a,
        distance_a,
        unit,
        name_b,
        name_b,
        distance_b,
        unit,
        name_a,
        unit,
        name_a,
        name_b,
    )


ORIGINAL_QUESTION = make_question("Tom", "Anna", "12", "3", "miles")
SHORT_QUESTION = "Name the longest river in Peru."
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "the market"),
    (4, None),
    (5, ""),
]


def test_templates_ignore_values_but_not_their_types():
    texts = [
        "Mary Ann pays $1,200.50 for twenty-five kg, she says",
        "“Émile pays €7 for 3 pounds” – he says…",
        "Tom pays $7 for Tom pounds, he says",
    ]
    literal, template = Canonicaliser().readings(["Zed", *texts, "", "日本語"])
    first, second, third = template.symbols[1:28].reshape(3, 9).tolist()
    assert first == second != third
    assert template.offsets.tolist() == [0, 1, 10, 19, 28, 28, 31]
    assert literal.offsets.tolist() == [0, 1, 12, 21, 30, 30, 33]


@pytest.mark.parametrize("is_large", [False, True])
def test_detects_verbatim_copies_and_consistent_substitutions(
    spark, monkeypatch, like_a_cluster, is_large
):
    if is_large:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "_FILTER_WORDS", (4, 4))
    consistent_variant = make_question("Mary Ann", "José", "twenty-five", "7.5", "km")
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Al", "1", "km", "Bo", "Cy", "2", "kg", "Di", "days", "Ed", "Flo"
    )
    cases = {
        f"{make_prose(1)} and {ORIGINAL_QUESTION} {make_prose(2)}": (1, True),
        ORIGINAL_QUESTION.upper().replace(" ", "\n ").replace(".", ";"): (1, True),
        " ".join(ORIGINAL_QUESTION.split()[:13]): (1, True),
        " ".join(ORIGINAL_QUESTION.split()[:12]): None,
        f"{make_prose(3, 200_000)} {consistent_variant}": (1, False),
        f"{consistent_variant} {make_question('Li', 'Omar', '9', '1', 'yards')}": (
            1,
            False,
        ),
        inconsistent_variant: None,
        "Quiz: name the longest river in peru": (2, True),
        "Name the longest river in Chile.": (2, False),
        "Name the longest road in Peru.": None,
        "One Two Three 4 5 6 Seven Eight": None,
        "we went to the market": None,
    }
    leaks = find_leaks(
        table(spark, enumerate(cases)), table(spark, BENCHMARK, ITEMS_SCHEMA)
    ).collect()
    expected = [(n, *leak) for n, leak in enumerate(cases.values()) if leak]
    assert sorted((row.doc_id, row.item_id, row.verbatim) for row in leaks) == expected
    assert all(
        row.consistency == 1 and (row.coverage == 1) == (row.doc_id != 2)
        for row in leaks
    )


def test_preserves_clean_and_edge_case_rows(spark):
    halves = [(6, "Name the longest"), (7, "river in Peru.")]
    clean_rows = [(2, None), (3, ""), (4, make_prose(4)), (4, make_prose(4)), *halves]
    docs_df = with_clashing_columns(
        table(
            spark,
            [
                (1, SHORT_QUESTION),
                (1, SHORT_QUESTION),
                (None, SHORT_QUESTION),
                *clean_rows,
            ],
        )
    )
    benchmark_df = with_clashing_columns(table(spark, BENCHMARK, ITEMS_SCHEMA))
    decontaminated_df = drop_contaminated(docs_df.coalesce(1), benchmark_df)
    rows = decontaminated_df.collect()
    assert sort_nulls_first(row[:2] for row in rows) == clean_rows
    assert decontaminated_df.columns == docs_df.columns and keeps_clashing_columns(rows)


def test_empty_tables(spark):
    assert (
        find_leaks(table(spark, []), table(spark, BENCHMARK, ITEMS_SCHEMA)).collect()
        == []
    )
    assert (
        drop_contaminated(
            table(spark, [(1, SHORT_QUESTION)]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_query_flags_only_documents_containing_an_item(spark, large_data):
    items = pq.read_table(f"{large_data}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{large_data}/documents.parquet").to_pylist()
    normalized_items = [" ".join(item.casefold().split()) for item in items]
    texts = {doc["doc_id"]: " ".join(doc["text"].casefold().split()) for doc in docs}
    expected = {
        doc_id: sum(item in text for item in normalized_items)
        for doc_id, text in texts.items()
    }
    rows = queries.benchmark_leaks(spark, large_data).collect()
    assert {row.doc_id: row.n_items for row in rows} == expected
    assert (
        sum(row.contaminated for row in rows) == sum(map(bool, expected.values())) > 0
    )


def test_short_repetition_does_not_match_long_repetition_in_item(spark):
    item = "find the rank of the matrix " + "0 " * 30
    benchmark_df = table(spark, [(1, item)], ITEMS_SCHEMA)
    docs_df = table(
        spark,
        [
            (1, f"{make_prose(1)} {'0 ' * 8} {make_prose(2)}"),
            (2, f"{make_prose(3)} {item}"),
        ],
    )
    assert find_leaks(docs_df, benchmark_df).collect() == [(2, 1, 1.0, 1.0, True)]


def test_long_repetition_does_not_match_short_repetitions_in_item(spark):
    item = f"{'la ' * 9} {make_prose(1).lower()} {'la ' * 8}"
    docs_df = table(spark, [(1, "la " * 100)])
    assert find_leaks(docs_df, table(spark, [(1, item)], ITEMS_SCHEMA)).collect() == []


def test_repeated_ngrams_do_not_cause_join_explosion(spark):
    # A many-to-many join on the repeated n-grams would produce ten billion rows.
    benchmark_df = table(spark, [(1, "tick tock " * 25_000)], ITEMS_SCHEMA)
    docs_df = table(spark, [(1, "tock tick " * 100_000)])
    assert find_leaks(docs_df, benchmark_df).collect() == [(1, 1, 1.0, 1.0, True)]


def test_two_word_vocabulary_against_brute_force(spark):
    rng = random.Random(0)
    items, docs = (
        [rng.choices(["on", "off"], k=k) for _ in range(30)] for k in (80, 20)
    )

    def find_overlaps(ngram_size: int) -> set[tuple[int, int]]:
        def get_ngrams(words: list[str]) -> set[tuple[str, ...]]:
            return set(zip(*(words[offset:] for offset in range(ngram_size))))

        pairs = ((d, i) for d in range(len(docs)) for i in range(len(items)))
        return {(d, i) for d, i in pairs if get_ngrams(docs[d]) & get_ngrams(items[i])}

    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    leaks = find_leaks(
        table(spark, enumerate(map(" ".join, docs))), benchmark_df
    ).collect()
    assert (
        set()
        < find_overlaps(13)
        <= {(row.doc_id, row.item_id) for row in leaks}
        < find_overlaps(8)
    )


def test_partial_matches_are_not_combined_across_duplicate_ids(spark):
    words = ORIGINAL_QUESTION.split()
    halves = [words[:10], ["so"] * 10 + words[10:20]]
    docs_df = table(spark, [(1, " ".join(half)) for half in halves])
    assert find_leaks(docs_df, table(spark, BENCHMARK, ITEMS_SCHEMA)).collect() == []
