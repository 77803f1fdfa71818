"""Binary search as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``; 0 for null input."""

    def advance(index: Column, exponent: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            index
        )

    exponents = F.sequence(F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0))
    return F.when(
        F.size(sorted_array) > 0, F.aggregate(exponents, F.lit(0), advance)
    ).otherwise(0)
