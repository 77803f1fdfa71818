"""Predicates and aggregates with well-defined results for nulls and empty groups."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def absent(*columns: str) -> Column:
    """Return whether all of the columns are null."""
    return reduce(and_, (F.col(column).isNull() for column in columns))


def is_true(column: str) -> Column:
    """Return whether a boolean column is true, treating null as false."""
    return F.col(column).eqNullSafe(True)


def labels_where(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one column per condition, containing its label when true and null otherwise."""
    return [F.when(condition, label) for label, condition in conditions.items()]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator)
