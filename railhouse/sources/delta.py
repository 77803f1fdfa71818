"""Delta Lake implementations of the zone tables.

Use these on object stores, where folder renames are not atomic. The cluster must have Delta Lake.
The classes expose the same interface to jobs as their Parquet counterparts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.functions.times import DateRange
from railhouse.operators.columns import conform_to_schema, empty_dataframe
from railhouse.operators.merge import SOURCE, TARGET, key_match_condition, stored
from railhouse.scratch import cached, checkpoint
from railhouse.sources.daily import ADOPTED
from railhouse.sources.keyed import UNDATED, collect_distinct_days
from railhouse.sources.tables import DAY, WRITE, MissingTableError, WriteId

FORMAT = "delta"


def _delta_api() -> Any:
    try:
        from delta.tables import DeltaTable
    except ImportError as error:
        raise RuntimeError(
            "Delta zones need the delta-spark package and its jars"
        ) from error
    return DeltaTable


class _DeltaZone:
    _hidden: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._api = _delta_api()

    def exists(self) -> bool:
        return self._api.isDeltaTable(self.spark, self.path)

    def is_plain_parquet(self) -> bool:
        return False

    def read(self) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"No table at {self.path}")
        return self.read_or_empty()

    def read_or_empty(self) -> DataFrame:
        return conform_to_schema(self._load(), self.schema).drop(*self._hidden)

    def _load(self) -> DataFrame:
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.format(FORMAT).load(self.path)

    def _table(self) -> Any:
        return self._api.forPath(self.spark, self.path)


class DeltaDailyTable(_DeltaZone):
    """An append-only table with a write ID per row. Relies on Delta data skipping on ``time``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.time = time

    def holds(self, write_id: WriteId) -> bool:
        return not self.read_write(write_id).isEmpty()

    def append(self, df: DataFrame, write_id: WriteId) -> None:
        tagged_df = df.withColumn(WRITE, F.lit(str(write_id)))
        txn_options = {"txnAppId": write_id.writer, "txnVersion": write_id.sequence}
        tagged_df.write.save(
            self.path, FORMAT, "append", mergeSchema=True, **txn_options
        )

    def read_write(
        self, write_id: WriteId, schema: StructType | None = None
    ) -> DataFrame:
        return self._tagged(schema).where(F.col(WRITE) == str(write_id)).drop(WRITE)

    def read_days(
        self, date_range: DateRange, schema: StructType | None = None
    ) -> DataFrame:
        return (
            self._tagged(schema)
            .where(date_range.holds_time(self.time))
            .fillna({WRITE: ADOPTED})
        )

    def expire(self, before: date, write_ids: Collection[str]) -> None:
        is_expired = DateRange.before(before).holds_time(self.time)
        if WRITE in self._load().columns:
            is_expired &= F.coalesce(WRITE, F.lit(ADOPTED)).isin(*write_ids)
        self._table().delete(is_expired)

    def _tagged(self, schema: StructType | None) -> DataFrame:
        return conform_to_schema(
            self._load(), StructType([*(schema or self.schema)]).add(WRITE, "string")
        )


class DeltaKeyedTable(_DeltaZone):
    """A table with one row per key, upserted with Delta's MERGE.

    The table is partitioned by ``day``, and the merge condition prunes unaffected partitions.
    Externally created tables without that column are merged without pruning. Writes are
    idempotent, so write IDs are not recorded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        day: Column,
        hidden: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._hidden = hidden
        self._day = F.coalesce(day, F.lit(UNDATED)).alias(DAY)

    def read_stored(self) -> DataFrame:
        df = self._load()
        if DAY in df.columns:
            return conform_to_schema(df, StructType([*self.schema]).add(DAY, "date"))
        return conform_to_schema(df, self.schema).select("*", self._day)

    def replace(self, df: DataFrame, write_id: WriteId) -> None:
        dated_df = df.select(*self.schema.names, self._day).hint("rebalance", DAY)
        dated_df.write.save(
            self.path, FORMAT, "overwrite", partitionBy=DAY, overwriteSchema=True
        )

    def merge(
        self, source: DataFrame, write_id: WriteId, replace_if: Column | None = None
    ) -> None:
        if not self.exists():
            self.replace(source, write_id)
            return
        with cached(source.select(*self.schema.names)) as source_df:
            merge_builder = self._matching(source_df).withSchemaEvolution()
            merge_builder.whenMatchedUpdateAll(
                replace_if
            ).whenNotMatchedInsertAll().execute()

    def delete(self, df: DataFrame, write_id: WriteId) -> None:
        self._matching(df).whenMatchedDelete().execute()

    @contextmanager
    def taking_out(self, condition: Column, write_id: WriteId) -> Iterator[DataFrame]:
        to_delete_df = checkpoint(self.read_stored().where(condition))
        yield to_delete_df
        if not to_delete_df.isEmpty():
            self.delete(to_delete_df, write_id)

    def _matching(self, source_df: DataFrame) -> Any:
        condition = key_match_condition(self.key)
        if DAY in self._load().columns:
            source_df = source_df.withColumn(DAY, self._day)
            condition &= stored(DAY).isin(
                UNDATED, *map(date.fromisoformat, collect_distinct_days(source_df))
            )
        return self._table().alias(TARGET).merge(source_df.alias(SOURCE), condition)
