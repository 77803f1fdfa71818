"""Forecast a run's delay at its destination.

Both models are trained on runs before a cut-off date and score the runs on or after it. Their ridge
penalty is equivalent to a fixed number of runs, so predictions for a rarely seen train fall back on
its type, operator and route, while those for a frequent train follow its own history.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.routes import ON_TIME_MINUTES, summarize_runs
from railhouse.functions.logic import all_not_null
from railhouse.functions.times import whole_seconds
from railhouse.models.features import (
    fit_classifier,
    fit_robust_regression,
    with_features,
)
from railhouse.schemas import RUN_KEY
from railhouse.scratch import checkpoint

_GAIN_PENALTY, _LATENESS_PENALTY = 20.0, 10.0
_HUBER_DELTA_MINUTES = 2.0


def _categorical_timetable_features() -> dict[str, Column]:
    passthrough_columns = (
        "train_number",
        "operator_short_code",
        "train_type",
        "train_category",
    )
    return {
        **{name: F.col(name) for name in passthrough_columns},
        "route": F.concat_ws(">", "origin_station", "destination_station"),
        "hour": F.hour("scheduled_start"),
        "weekend": F.weekday("departure_date") >= 5,
    }


def _numeric_timetable_features() -> dict[str, Column]:
    return {"length": F.log1p(whole_seconds("scheduled_start", "scheduled_end") / 3600)}


def _split(runs: DataFrame, cut_off: date) -> tuple[DataFrame, DataFrame]:
    checkpointed_runs = checkpoint(runs)
    is_before_cutoff = F.col("departure_date") < F.lit(cut_off)
    return checkpointed_runs.where(is_before_cutoff), checkpointed_runs.where(
        ~is_before_cutoff
    )


def forecast_final_delay(standard: DataFrame, cut_off: date) -> DataFrame:
    """Predict, at departure, the final delay of each run on or after ``cut_off``.

    The label is the change in delay en route, in minutes. A Huber loss limits the influence of
    rare disruptions and entry errors. Without training runs, the prediction is 0.
    """
    runs = summarize_runs(standard).where(
        (F.col("route_rows") >= 2) & all_not_null("start_delay", "final_delay")
    )
    train_df, scoring_df = _split(runs, cut_off)
    start_delay = F.col("start_delay").cast("double")
    delay_bucket = F.signum(start_delay) * F.ceil(F.log2(F.abs(start_delay) + 1))
    features = {
        **_categorical_timetable_features(),
        "start": delay_bucket,
    }, _numeric_timetable_features()

    prediction = F.lit(0.0)
    if num_examples := train_df.count():
        labelled_df = with_features(train_df, *features).withColumn(
            "label", F.col("final_delay") - start_delay
        )
        model = fit_robust_regression(
            labelled_df, _GAIN_PENALTY / num_examples, _HUBER_DELTA_MINUTES
        )
        scoring_df = model.transform(with_features(scoring_df, *features))
        prediction = start_delay + F.col("prediction")
    return scoring_df.select(
        *RUN_KEY, "start_delay", "final_delay", prediction.alias("predicted_delay")
    )


def forecast_lateness(standard: DataFrame, cut_off: date) -> DataFrame:
    """Predict the probability that each run on or after ``cut_off`` ends late.

    Uses timetable features only. If the training set is empty or has a single class, the
    prediction is its Laplace-smoothed share of late runs.
    """
    runs = summarize_runs(standard).where(all_not_null("final_delay"))
    is_late = F.col("final_delay") > ON_TIME_MINUTES
    train_df, scoring_df = _split(runs.withColumn("is_late", is_late), cut_off)
    features = _categorical_timetable_features(), _numeric_timetable_features()

    num_examples, num_late = train_df.agg(F.count("*"), F.count_if("is_late")).first()
    probability = F.lit((num_late + 1) / (num_examples + 2))
    if 0 < num_late < num_examples:
        labelled_df = train_df.withColumn("label", F.col("is_late").cast("int"))
        model = fit_classifier(
            with_features(labelled_df, *features), _LATENESS_PENALTY / num_examples
        )
        scoring_df = model.transform(with_features(scoring_df, *features))
        probability = vector_to_array(F.col("probability"))[1]
    return scoring_df.select(*RUN_KEY, "is_late", probability.alias("late_probability"))
