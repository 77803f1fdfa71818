"""Exact integer quantiles, computed from a histogram instead of the raw values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add per-group quantiles of ``value_col`` to each row, one column per ``percentiles`` entry.

    ``weight_col`` holds each value's frequency; nulls are ignored. The p% quantile of n values is
    the one at position ceiling(p * n / 100). A hot key has larger weights but few extra rows.
    """
    window = Window.partitionBy(*group_cols)
    non_null_weight = F.sum(F.when(F.col(value_col).isNotNull(), F.col(weight_col)))
    cumulative_df = histogram.withColumns(
        {
            "_reached": non_null_weight.over(window.orderBy(value_col)),
            "_all": non_null_weight.over(window),
        }
    )

    def compute_quantile(percentile: int) -> Column:
        meets_threshold = F.col("_reached") * 100 >= F.col("_all") * percentile
        return F.min(F.when(meets_threshold, F.col(value_col))).over(window)

    quantiles = {
        name: compute_quantile(percentile) for name, percentile in percentiles.items()
    }
    return cumulative_df.withColumns(quantiles).drop("_reached", "_all")
