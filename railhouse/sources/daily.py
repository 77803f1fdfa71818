"""Append-only table partitioned by day for partition pruning and retention."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.functions.times import DateRange, to_utc_date
from railhouse.operators.columns import empty_dataframe
from railhouse.sources.files import Location
from railhouse.sources.tables import DAY, WRITE, AppendTable, WriteId

# Placeholder write ID for a table's pre-existing rows.
ADOPTED = ""

_EXPIRY_PREFIX = "_expiry-"


class DailyTable(AppendTable):
    """A table partitioned as ``write_id=W/day=D``, where ``day`` is the UTC date of ``time``.

    Each row group is read by a single task. Set ``row_group_bytes`` to increase parallelism when
    rows are expensive to process relative to their size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        row_group_bytes: int | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.time = time
        self._options = (
            {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
        )

    def read_or_empty(self) -> DataFrame:
        return self.read_days(DateRange()).drop(WRITE)

    def read_days(
        self, date_range: DateRange, schema: StructType | None = None
    ) -> DataFrame:
        """Return the rows in a date range, including the write ID column."""
        schema = schema or self.schema
        dfs = list(self._parts(date_range, schema))
        if not dfs:
            return empty_dataframe(
                self.spark, StructType([*schema]).add(WRITE, "string")
            )
        return reduce(DataFrame.union, dfs)

    def expire(self, before: date, write_ids: Collection[str]) -> None:
        """Soft-delete the given writes' rows older than ``before``. No files are removed."""
        cutoffs = self._first_days()
        cutoffs |= {
            write_id: max(before, cutoffs.get(write_id, before))
            for write_id in write_ids
        }
        sequence = len(self.root.names(f"{_EXPIRY_PREFIX}*"))
        with (self.root / f"{_EXPIRY_PREFIX}{sequence:08d}.json").staged() as staging:
            staging.write_note(
                {write_id: day.isoformat() for write_id, day in cutoffs.items()}
            )

    def _first_days(self) -> dict[str, date]:
        """Return the earliest retained day for each write ID that has a retention cutoff."""
        name = self.root.last_name(f"{_EXPIRY_PREFIX}*")
        cutoffs = (self.root / name).read_note() if name else {}
        return {write_id: date.fromisoformat(day) for write_id, day in cutoffs.items()}

    def _parts(self, date_range: DateRange, schema: StructType) -> Iterator[DataFrame]:
        cutoffs = self._first_days()
        base_paths = self._base_paths()
        folders_by_cutoff = defaultdict(list)
        for name in self.root.names():
            if name.startswith(f"{WRITE}="):
                folders_by_cutoff[cutoffs.get(name.removeprefix(f"{WRITE}="))].append(
                    name
                )
            else:
                base_paths.append((self.root / name).path)
        if self.root.is_file():
            base_paths.append(self.root.path)

        if base_paths:
            df = self._load(base_paths, schema).withColumn(WRITE, F.lit(ADOPTED))
            yield df.where(date_range.since(cutoffs.get(ADOPTED)).holds_time(self.time))
        partitioned_schema = StructType([*schema]).add(WRITE, "string").add(DAY, "date")
        for cutoff, folders in folders_by_cutoff.items():
            df = self._load_partitions(folders, partitioned_schema)
            yield df.where(date_range.since(cutoff).holds_day(F.col(DAY))).drop(DAY)

    def _folder(self, write_id: WriteId) -> Location:
        return self.root / f"{WRITE}={write_id}"

    def _write(self, df: DataFrame, path: str) -> None:
        dated_df = df.withColumn(DAY, to_utc_date(self.time))
        dated_df.write.options(**self._options).partitionBy(DAY).parquet(path)
