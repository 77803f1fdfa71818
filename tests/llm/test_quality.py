"""Tests for the quality classifier: features, model and accuracy on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railhouse.llm import queries
from railhouse.llm.additive_model import fit_additive_model
from railhouse.llm.quality import drop_low_quality, fit_quality_model, score_quality
from railhouse.llm.quality_features import FEATURE_NAMES, build_feature_matrix
from tests.llm.corpus import (
    make_junk,
    keeps_clashing_columns,
    make_prose,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
TRAINING_DOCS = [
    (n, make_prose(n, 20 + n) if n % 4 else make_junk(n, 20 + n)) for n in range(240)
]
TRAINING_LABELS = [(n, int(n % 4 > 0)) for n in range(240)]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = table(
        spark, [*TRAINING_DOCS, TRAINING_DOCS[0], (None, "no id"), (500, None)]
    )
    edge_case_labels = [(0, 1), (None, 1), (1, None), (2, 7), (999, 0), (500, 0)]
    labels_df = table(spark, TRAINING_LABELS + edge_case_labels, LABELS_SCHEMA)
    return fit_quality_model(
        with_clashing_columns(docs_df), with_clashing_columns(labels_df)
    )


def test_features_match_hand_computed_values():
    matrix = build_feature_matrix(pa.array(["Go", "Go go 42.\nGo go 42.", None, ""]))
    features = dict(zip(FEATURE_NAMES, matrix[1]))
    expected = {
        "words": 6,
        "digits": 4 / 19,
        "capitalised_words": 2 / 6,
        "doubled_words": 2 / 6,
        "repeated_words": 4 / 6,
        "commonest_word": 4 / 6,
        "repeated_phrases": 1 / 4,
        "line_length": 9,
        "repeated_lines": 1 / 2,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not matrix[2:].any()


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).random((3000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def fit_and_evaluate(num_pairs: int) -> tuple[float, set]:
        fitted_model = fit_additive_model(
            features[:2000], labels[:2000], pairs=num_pairs
        )
        is_correct = (fitted_model.predict(features[2000:]) > 0.5) == labels[2000:]
        return is_correct.mean(), {
            term for term in fitted_model.tables if len(term) == 2
        }

    assert fit_and_evaluate(0)[0] < 0.6
    assert fit_and_evaluate(1) == (pytest.approx(1, abs=0.06), {(1, 3)})


def test_recovers_true_probabilities_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.random((8000, 6))
    probabilities = np.where(features[:, 0] > 0.3, 0.9, 0.1)
    fitted_model = fit_additive_model(
        features, (rng.random(8000) < probabilities).astype(int)
    )
    assert np.abs(fitted_model.predict(features) - probabilities).mean() < 0.03


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    text_with_junk_suffix = make_prose(1, 200) + make_junk(3, 300_000)
    texts = [
        make_prose(900),
        make_prose(900),
        make_junk(901),
        None,
        "",
        text_with_junk_suffix,
    ]
    docs_df = with_clashing_columns(table(spark, enumerate(texts)))
    rows = (
        score_quality(docs_df.withColumn("score", docs_df.text), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in (*rows[:3], rows[5])] == [1, 1, 0, 0]
    assert rows[0].score == rows[1].score and rows[3].score == rows[4].score
    assert all(0 <= row.score <= 1 for row in rows) and keeps_clashing_columns(rows)

    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        row.doc_id for row in rows if row.predicted
    }
    assert score_quality(table(spark, []), model).collect() == []


def test_score_defaults_to_one_half_without_labels(spark):
    untrained_model = fit_quality_model(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_quality(table(spark, [(1, "any")]), untrained_model).first().score == 0.5
    )


def test_training_respects_row_limit(spark):
    labels_df = table(spark, [(n, 1) for n in range(1000)], LABELS_SCHEMA)
    fitted_model = fit_quality_model(
        table(spark, TRAINING_DOCS), labels_df, most_rows=30
    )
    assert np.exp(fitted_model.intercept) == pytest.approx(30 + 1)


def test_predicts_held_out_labels_without_leakage(spark, usual_data, tmp_path):
    labels = pq.read_table(f"{usual_data}/labels.parquet").to_pylist()
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, usual_data).collect()
    }
    assert all(scores[row["doc_id"]].held_out for row in held_out)
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.95
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{usual_data}/documents.parquet")
    rescored_rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert {row.doc_id: row for row in rescored_rows} == scores
