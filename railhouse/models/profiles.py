"""Cluster stations by their distribution of traffic over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.functions.logic import all_not_null
from railhouse.scratch import checkpoint

_BUCKET_HOURS = 4
SHARE_START_HOURS = {f"share_{hour:02d}": hour for hour in range(0, 24, _BUCKET_HOURS)}


def build_daily_profiles(standard: DataFrame) -> DataFrame:
    """Compute each station's movement count and its share in each four-hour UTC bucket."""
    hour = F.hour("scheduled_time")
    movement_count = F.count("*")
    shares = (
        (
            F.count_if(hour.between(start_hour, start_hour + _BUCKET_HOURS - 1))
            / movement_count
        ).alias(name)
        for name, start_hour in SHARE_START_HOURS.items()
    )
    valid_df = standard.where(all_not_null("station_short_code", "scheduled_time"))
    return valid_df.groupBy("station_short_code").agg(
        movement_count.alias("movements"), *shares
    )


def cluster_profiles(
    standard: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return the daily profiles with a k-means ``cluster_id``, weighting all stations equally."""
    profiles = checkpoint(build_daily_profiles(standard))
    if len(profiles.select(*SHARE_START_HOURS).distinct().take(2)) < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*SHARE_START_HOURS))
    )
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
