"""Feature vectors and models whose size does not grow with the number of trains and stations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.scratch import create_scratch_folder

NUM_HASH_FEATURES = 2**14
ITERATIONS = 20
_IRLS_ITERATIONS = 2


def with_features(
    df: DataFrame,
    categorical: Mapping[str, Column],
    numeric: Mapping[str, Column] | None = None,
    num_features: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Add hashed ``features``. Null is its own category, and unseen values need no vocabulary."""
    input_columns = {
        **{
            f"_{n}": F.coalesce(c.cast("string"), F.lit("<none>"))
            for n, c in categorical.items()
        },
        **{f"_{n}": F.zeroifnull(c.cast("double")) for n, c in (numeric or {}).items()},
    }
    hasher = FeatureHasher(
        numFeatures=num_features, inputCols=list(input_columns), outputCol="features"
    )
    return hasher.transform(df.withColumns(input_columns)).drop(*input_columns)


def _fit(estimator: Estimator, train_df: DataFrame, reg_param: float) -> Model:
    """Fit a model of ``label`` on ``features`` with a ridge penalty.

    The model is saved and reloaded to drop its training summary. The summary references the
    session, which Spark 4.1 cannot serialize for executors once it has observed any metrics.
    """
    estimator.setParams(maxIter=ITERATIONS, regParam=reg_param, standardization=False)
    model = estimator.fit(train_df)
    path = (create_scratch_folder(train_df.sparkSession) / "model").path
    model.save(path)
    return type(model).load(path)


def fit_classifier(train_df: DataFrame, reg_param: float) -> Model:
    return _fit(LogisticRegression(), train_df, reg_param)


def fit_robust_regression(
    train_df: DataFrame, reg_param: float, huber_delta: float
) -> Model:
    """Fit a regression with a Huber loss, which caps a residual's influence at ``huber_delta``.

    Uses iteratively reweighted least squares (IRLS), starting from the residuals around the median
    label. Spark's built-in Huber solver needs far more passes on such sparse features.
    """
    abs_residual = F.abs(F.col("label") - F.col("prediction"))
    weight = huber_delta / F.greatest(abs_residual, F.lit(huber_delta))
    (median,) = train_df.approxQuantile("label", [0.5], 0.001)
    predictions = train_df.withColumn("prediction", F.lit(median))
    for _ in range(_IRLS_ITERATIONS):
        weighted_df = predictions.withColumn("weight", weight).drop("prediction")
        model = _fit(LinearRegression(weightCol="weight"), weighted_df, reg_param)
        predictions = model.transform(train_df)
    return model
