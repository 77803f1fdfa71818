"""Skew-resistant running aggregates and lag/lead within groups of any size.

A regular window processes each group in one task. Here rows are first range-partitioned by the key
and sort columns into *slices* of similar size, so a hot key spans many. Windows run per slice, and
the result is combined with a single carry-over value from the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.operators.skew import lookup_join
from railhouse.scratch import checkpoint

_SLICE = "_slice"
_SUMMARY = "_summary"
_CARRIED = "_carried"


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition the rows. The checkpoint pins the bounds, which Spark picks by sampling."""
        partitioned_df = df.repartitionByRange(*keys, *order)
        return cls(
            checkpoint(partitioned_df.withColumn(_SLICE, F.spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; subsequent operations see only those that match."""
        return replace(self, sliced=checkpoint(self.sliced.where(condition)))

    def with_max_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum value among the group's preceding rows, or null if there is none."""
        return self._scan(name, value, F.max(value), F.max, F.greatest)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null value among the group's preceding rows."""
        last_value = F.max_by(value, self._place_of(value))
        return self._scan(name, value, last_value, _last_non_null, F.coalesce)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null value among the group's following rows."""
        first_value = F.min_by(value, self._place_of(value))
        return self._scan(
            name, value, first_value, _last_non_null, F.coalesce, direction=F.desc
        )

    def with_row_number(self, name: str) -> OrderedGroups:
        """Add a one-based row number within each group."""

        def combine_counts(local_count: Column, offset: Column) -> Column:
            return F.zeroifnull(local_count) + F.zeroifnull(offset) + 1

        return self._scan(name, F.lit(1), F.count("*"), F.sum, combine_counts)

    def _place_of(self, value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*self.order))

    def _scan(
        self,
        name: str,
        value: Column,
        slice_agg: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = F.asc,
    ) -> OrderedGroups:
        """Run an exclusive scan per slice and combine it with ``slice_agg`` of preceding slices."""

        def aggregate_preceding(
            column: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_cols)
            )
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        slice_keys = [*self.keys, _SLICE]
        carry_df = (
            self.sliced.groupBy(*slice_keys)
            .agg(slice_agg.alias(_SUMMARY))
            .select(
                *slice_keys,
                aggregate_preceding(F.col(_SUMMARY), self.keys, [_SLICE]).alias(
                    _CARRIED
                ),
            )
            .where(F.col(_CARRIED).isNotNull())
        )
        partial_df = self.sliced.withColumn(
            name, aggregate_preceding(value, slice_keys, self.order)
        )
        # Safe to broadcast: only one group can span each boundary, so it has fewer rows than slices.
        joined_df = lookup_join(partial_df, F.broadcast(carry_df), slice_keys, "left")
        result_df = joined_df.withColumn(name, combine(F.col(name), F.col(_CARRIED)))
        return replace(self, sliced=result_df.drop(_CARRIED))
