"""Upserts as joins, and the rules that decide whether a stored row gives way."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.schemas import LOG_POSITION, STANDARD, STOP_ID

# The names by which a merge condition addresses the stored row and the incoming one.
TARGET, SOURCE = "stored", "incoming"


def stored(column: str) -> Column:
    return F.col(f"{TARGET}.{column}")


def incoming(column: str) -> Column:
    return F.col(f"{SOURCE}.{column}")


def same_key(key: Sequence[str]) -> Column:
    return reduce(and_, (stored(column) == incoming(column) for column in key))


def is_newer() -> Column:
    """The incoming row is from a strictly later message."""
    return incoming("message_timestamp") > stored("message_timestamp")


def is_later_in_log() -> Column:
    """Like :func:`is_newer`, but log positions break a tie if the stored row has one."""
    tied = incoming("message_timestamp") == stored("message_timestamp")
    further = F.struct(*map(incoming, LOG_POSITION)) > F.struct(
        *map(stored, LOG_POSITION)
    )
    return is_newer() | (tied & stored("msg_offset").isNotNull() & further)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    replace_if: Column | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """``target`` with matching rows replaced whole by ``source`` and its other rows added.

    Keys must be non-null and unique on each side, so the join has no hot key. With ``replace_if``,
    a condition on :func:`stored` and :func:`incoming` columns, other matches stay as they are.
    Without it only the source's keys are joined, under the join hint ``strategy`` if one is given.
    """
    if replace_if is None:
        keys = source.select(*key)
        untouched = target.join(
            keys.hint(strategy) if strategy else keys, list(key), "left_anti"
        )
        return untouched.unionByName(source).select(*target.columns)
    paired = target.alias(TARGET).join(source.alias(SOURCE), same_key(key), "full")
    takes_over = stored(key[0]).isNull() | (incoming(key[0]).isNotNull() & replace_if)
    return paired.withColumn("_takes_over", takes_over).select(
        *(
            F.when(F.col("_takes_over"), incoming(column))
            .otherwise(stored(column))
            .alias(column)
            for column in target.columns
        )
    )


def merge_actions(before: DataFrame, merged: DataFrame) -> DataFrame:
    """What a merge did to each id, from the standard zone before it and the rows that it wrote."""
    old = before.alias(TARGET).hint("merge")
    paired = merged.alias(SOURCE).join(old, same_key([STOP_ID]), "left")
    same_row = reduce(
        and_, (incoming(name).eqNullSafe(stored(name)) for name in STANDARD.names)
    )
    action = (
        F.when(stored(STOP_ID).isNull(), "inserted")
        .when(same_row, "unchanged")
        .otherwise("updated")
    )
    went_back = incoming("message_timestamp") < stored("message_timestamp")
    return paired.select(
        incoming(STOP_ID),
        action.alias("merge_action"),
        stored("message_timestamp").alias("old_message_timestamp"),
        stored("train_version").alias("old_version"),
        incoming("message_timestamp").alias("new_message_timestamp"),
        incoming("train_version").alias("new_version"),
        went_back.eqNullSafe(True).alias("went_back"),
    )
