"""Predict missing delay causes with naive Bayes.

The model is a table of counts that is joined to the rows being scored, so it supports any number of
categories and stations.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.routes import ON_TIME_MINUTES, observed_delay
from railhouse.functions.logic import all_not_null, total
from railhouse.operators.skew import lookup_join, measured
from railhouse.schemas import STOP_ID
from railhouse.scratch import checkpoint

_FEATURE_KEY = ["circumstance", "value"]


def _delay_features() -> list[Column]:
    """Return station, train, stop, hour and delay features. None is derived from the causes."""
    return [
        F.col("station_short_code"),
        F.concat_ws(" ", "operator_short_code", "train_type", "train_category"),
        F.concat_ws(" ", "row_type", "commercial_stop", all_not_null("train_ready")),
        F.hour("scheduled_time").cast("string"),
        F.ceil(F.log2(F.greatest("difference_in_minutes", F.lit(1)))).cast("string"),
    ]


def _compute_log_odds(
    feature_counts: DataFrame,
    category_counts: DataFrame,
    num_examples: int,
    smoothing: float,
) -> DataFrame:
    """Compute each category's log-odds with no matching features, and the gain from each match."""
    feature_shares = feature_counts.groupBy(*_FEATURE_KEY).agg(
        (F.sum("count") / max(num_examples, 1)).alias("share")
    )
    unseen_penalty = len(_delay_features()) * F.log1p(F.col("size") / smoothing)
    return lookup_join(
        lookup_join(feature_counts, feature_shares, _FEATURE_KEY),
        category_counts,
        ["category"],
    ).select(
        *_FEATURE_KEY,
        "category",
        (F.log("size") - unseen_penalty).alias("base"),
        F.log1p(F.col("count") / (smoothing * F.col("share"))).alias("gain"),
    )


def suggest_causes(
    standard: DataFrame, cut_off: date, smoothing: float = 30.0
) -> DataFrame:
    """Predict a cause category for each row on or after ``cut_off`` that has one or was late.

    A row's known category is that of its first cause. The model is trained on earlier rows only;
    without any, the prediction is null. Every category can be predicted. Each gets ``smoothing``
    pseudo-examples with the overall feature distribution, so a misspelling seen once rarely wins.
    """
    category = F.get("causes", 0)["category_code"]
    features_df = standard.withColumns(
        {"category": category, "case": F.array(*_delay_features())}
    )
    has_label = all_not_null("category")
    is_before_cutoff = F.col("departure_date") < F.lit(cut_off)
    scoring_df = features_df.where(
        ~is_before_cutoff & (has_label | (observed_delay() > ON_TIME_MINUTES))
    )
    exploded_features = F.posexplode("case").alias(*_FEATURE_KEY)

    train_df = features_df.where(is_before_cutoff & has_label).select(
        "category", exploded_features
    )
    feature_counts = checkpoint(train_df.groupBy("category", *_FEATURE_KEY).count())
    category_counts = (
        feature_counts.where("circumstance = 0")
        .groupBy("category")
        .agg(F.sum("count").alias("size"))
    )
    most_frequent = F.min(F.struct(-F.col("size"), "category"))["category"]
    num_examples, fallback_category = category_counts.agg(
        total("size"), most_frequent
    ).first()

    log_odds = measured(
        _compute_log_odds(feature_counts, category_counts, num_examples, smoothing)
    )
    predictions = (
        lookup_join(
            scoring_df.select("case").distinct().select("case", exploded_features),
            log_odds,
            _FEATURE_KEY,
        )
        .groupBy("case", "category")
        .agg((F.max("base") + F.sum("gain")).cast("decimal(18,9)").alias("log_odds"))
        .groupBy("case")
        .agg(
            F.min(F.struct(-F.col("log_odds"), "category"))["category"].alias("choice")
        )
    )
    return lookup_join(scoring_df, predictions, ["case"], "left").select(
        STOP_ID,
        F.col("category").alias("known_category"),
        F.coalesce("choice", F.lit(fallback_category)).alias("predicted_category"),
    )
