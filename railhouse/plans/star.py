"""A star schema for reporting: a stop fact table with station, operator and run dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.logic import all_not_null
from railhouse.operators.skew import broadcast_if_small, estimate_max_bytes
from railhouse.operators.standardize import latest_per_key
from railhouse.schemas import RUN_KEY, STOP_ID
from railhouse.sources.files import Location

FACT_TABLE = "fact_stops"
MEASURES = (
    "row_type",
    "cancelled",
    "scheduled_time",
    "actual_time",
    "difference_in_minutes",
)
# Surrogate key of the unknown member, used for a missing station, operator or run.
UNKNOWN_MEMBER_KEY = -1


def _most_frequent_values(
    rows: DataFrame, identity: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return each attribute's non-null mode per key, using the smallest value on a tie."""
    return rows.groupBy(*identity).agg(
        *(F.mode(v, deterministic=True).alias(v) for v in values)
    )


def _latest_values(
    rows: DataFrame, identity: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the attributes of the latest row per key, including nulls."""
    latest_df = latest_per_key(rows, identity, ["message_timestamp", STOP_ID])
    return latest_df.select(*identity, *values)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a natural key (``identity``) and attributes (``values``).

    ``agree`` resolves conflicting attribute values into one row per key.
    """

    name: str
    identity: Sequence[str]
    values: Sequence[str]
    agree: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def write(self, standard_df: DataFrame, folder: Location) -> None:
        dim_df = self.agree(
            standard_df.where(all_not_null(*self.identity)), self.identity, self.values
        )
        unknown_df = standard_df.sparkSession.range(
            UNKNOWN_MEMBER_KEY, UNKNOWN_MEMBER_KEY + 1, numPartitions=1
        ).toDF(self.key)
        keyed_df = dim_df.withColumn(self.key, F.monotonically_increasing_id())
        unknown_df.unionByName(keyed_df, allowMissingColumns=True).write.parquet(
            self._path(folder)
        )

    def read(self, folder: Location) -> DataFrame:
        """Read the dimension table, adding a broadcast hint if it is small."""
        dim_df = folder.spark.read.parquet(self._path(folder))
        return broadcast_if_small(dim_df, estimate_max_bytes(dim_df))

    def _path(self, folder: Location) -> str:
        return (folder / f"dim_{self.name}").path


DIMENSIONS = (
    Dimension(
        "station",
        ["station_short_code"],
        ["station_uic_code", "country_code"],
        _most_frequent_values,
    ),
    Dimension(
        "operator",
        ["operator_short_code"],
        ["operator_uic_code"],
        _most_frequent_values,
    ),
    Dimension(
        "run",
        RUN_KEY,
        ["train_type", "train_category", "train_cancelled"],
        _latest_values,
    ),
)


def write_star(standard_df: DataFrame, path: str) -> None:
    """Write the dimension and fact tables to a new folder atomically.

    Foreign keys are looked up in the stored dimensions, so each fact matches exactly one row per
    dimension. Surrogate keys are only valid within one output folder.
    """
    with Location(standard_df.sparkSession, path).staged() as staging_dir:
        facts_df = standard_df
        for dimension in DIMENSIONS:
            dimension.write(standard_df, staging_dir)
            keys_df = dimension.read(staging_dir).select(
                dimension.key, *dimension.identity
            )
            facts_df = facts_df.join(keys_df, list(dimension.identity), "left")
        key_cols = [dimension.key for dimension in DIMENSIONS]
        facts_df = facts_df.select(STOP_ID, *key_cols, *MEASURES).fillna(
            UNKNOWN_MEMBER_KEY, key_cols
        )
        facts_df.write.parquet((staging_dir / FACT_TABLE).path)


def read_star(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table and join it to its dimensions."""
    folder = Location(spark, path)
    facts_df = spark.read.parquet((folder / FACT_TABLE).path)
    for dimension in DIMENSIONS:
        facts_df = facts_df.join(dimension.read(folder), dimension.key)
    dim_cols = (name for dim in DIMENSIONS for name in (*dim.identity, *dim.values))
    return facts_df.select(
        STOP_ID, *(dim.key for dim in DIMENSIONS), *dim_cols, *MEASURES
    )
