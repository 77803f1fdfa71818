"""Global running totals in id order, with one shuffle and no single-partition window."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.functions.search import bisect_right
from railhouse.operators.columns import unique_column_name

_SAMPLES_PER_RANGE = 50
# Number of leading tie-break bits used as a salt to split one id across several ranges.
_SALT_BITS = 32


def _array_literal(values: Sequence[int | None]) -> Column:
    """Build an array literal from JSON, avoiding the per-element JVM calls made by ``lit``."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _compute_range_bounds(df: DataFrame, key: Column) -> list[int | None]:
    """Sample the keys to find bounds for similarly sized ranges, about one per shuffle partition."""
    sample_size = _SAMPLES_PER_RANGE * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys = df.select(key.alias("key"))
    sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0).collect()
    sorted_keys = sorted(
        (row.key for row in sample), key=lambda key: (key is not None, key or 0)
    )
    return sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _range_index(bounds: list[int | None], key: Column, salt: Column) -> Column:
    """Return a row's range index. Keys that start several ranges are split by ascending salt."""
    null_count = bounds.count(None)
    bound_counts = Counter(bounds)
    last_range = bisect_right(_array_literal(bounds[null_count:]), key) + null_count
    if len(bound_counts) == len(bounds):
        return last_range
    is_bound = key.eqNullSafe(F.get(_array_literal(bounds), last_range - 1))
    num_ranges = F.get(
        _array_literal([1, *(bound_counts[bound] for bound in bounds)]), last_range
    )
    offset_from_last = F.shiftright(
        (2**_SALT_BITS - 1 - salt) * num_ranges, _SALT_BITS
    ).cast("int")
    return last_range - F.when(is_bound, offset_from_last).otherwise(0)


def with_exclusive_prefix_sum(
    df: DataFrame, output_column: str, amount: Column, id_column: str, tie_break: Column
) -> DataFrame:
    """Add the sum of ``amount`` over preceding rows, by integer id (nulls first), then tie-break.

    ``tie_break`` is a 64-bit hash. The result is sorted in this order within and across partitions.
    Two passes over just the ids and amounts compute the range bounds and per-range totals, so
    ``df`` must be deterministic. The choice of bounds does not affect the sums.

    A skewed id that spans several ranges, as null might, is split by ``tie_break``, which the
    second pass then also reads. Only rows with the same id and tie-break always share a task.
    """
    key = F.col(id_column)
    range_col = unique_column_name(df, "range")
    bounds = _compute_range_bounds(df, key)
    salt = F.shiftright(tie_break, 64 - _SALT_BITS) + 2 ** (_SALT_BITS - 1)
    ranged_df = df.withColumn(range_col, _range_index(bounds, key, salt))
    totals = dict(ranged_df.groupBy(range_col).agg(F.sum(amount)).collect())
    offsets = list(
        accumulate((totals.get(index) or 0 for index in range(len(bounds))), initial=0)
    )

    range_window = Window.partitionBy(range_col).orderBy(key, tie_break)
    local_sum = F.sum(amount).over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.get(_array_literal(offsets), F.col(range_col)) + F.zeroifnull(local_sum)
    return (
        ranged_df.repartitionById(len(bounds) + 1, range_col)
        .withColumn(output_column, total)
        .drop(range_col)
    )
