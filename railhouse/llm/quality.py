"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.llm.additive_model import AdditiveModel, fit_additive_model
from railhouse.llm.arrays import from_binary, map_chunks, to_binary
from railhouse.llm.quality_features import FEATURE_NAMES, build_feature_matrix

# Favour recall: dropping a good document costs more than keeping a borderline one.
KEEP_THRESHOLD = 0.3


def _pack_features(texts: pa.Array) -> pa.Array:
    return to_binary(
        build_feature_matrix(texts).ravel(),
        np.arange(len(texts) + 1) * len(FEATURE_NAMES),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    most_rows: int = 40_000,
) -> AdditiveModel:
    """Fit a quality model on at most ``most_rows`` labelled documents, sampled by id hash.

    The tables are joined on ``doc_id``. Only the sampled labels are broadcast, and only their
    features are collected. Labels with a null id, no matching document, or a value other than 0 or
    1 are ignored. Conflicting labels resolve to the minimum, and duplicate documents count once.
    With no usable labels, the model scores every text 0.5.
    """
    label = F.col(label_column).cast("int")
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(most_rows)
    )
    features = map_chunks(F.col("text"), lambda: _pack_features, "binary")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label", id_hash.alias("lot"))
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("lot")
    )
    values, _ = from_binary(examples["features"].combine_chunks(), np.float32)
    return fit_additive_model(
        values.reshape(-1, len(FEATURE_NAMES)), examples["label"].to_numpy()
    )


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Predict the probability of label 1 from the full, untruncated text. Null is treated as empty."""

    def score_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(build_feature_matrix(texts)))

    return map_chunks(text, lambda: score_chunk, "double")


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) without a shuffle.

    Scores depend only on the text, so duplicate rows get the same score. Empty input produces an
    empty result. Existing columns with these two names are overwritten, and all others are kept.
    """
    scored = docs.withColumn("score", quality_score(F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Drop rows whose text scores below ``threshold``, leaving the rest unchanged."""
    return docs.where(quality_score(F.col("text"), model) >= threshold)
