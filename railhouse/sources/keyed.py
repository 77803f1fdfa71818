"""Copy-on-write upserts into plain Parquet, for clusters without a table format supporting MERGE.

Spark cannot overwrite files it is reading, and a failed overwrite would lose data. Each write
therefore stores the changed day partitions in a new version folder, with a manifest that also
points to the unchanged partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.operators.merge import upsert
from railhouse.operators.skew import choose_join_strategy
from railhouse.scratch import cached
from railhouse.sources.tables import DAY, ParquetTable, WriteId

# Default partition for rows with a null day.
UNDATED = date(1970, 1, 1)

_VERSION = "version"
_VERSION_NOTE = "_version.json"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    # Maps each day partition to the number of the version that stores it.
    days: dict[str, int] = field(default_factory=dict)
    # Maps each writer to its last committed sequence number.
    writers: dict[str, int] = field(default_factory=dict)

    def holds(self, write_id: WriteId) -> bool:
        return self.writers.get(write_id.writer, -1) >= write_id.sequence


def _folder_name(version_number: int) -> str:
    return f"{_VERSION}={version_number:010d}"


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Collect the distinct values of the ``day`` column as ``yyyy-MM-dd`` strings."""
    return [day for (day,) in df.select(F.col(DAY).cast("string")).distinct().collect()]


class KeyedTable(ParquetTable):
    """A table with one row per key, partitioned by ``day``.

    Rows that share a key must have the same day or a null day. This lets a merge read and rewrite
    only the source's partitions and the undated partition. Pre-existing plain Parquet data is
    copied into day partitions by :meth:`adopt` or the first write, and is never read again.

    ``hidden`` lists the internal columns of ``schema`` that writers use and :meth:`read` omits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        day: Column | None = None,
        hidden: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._hidden = hidden
        self._day = (
            F.lit(UNDATED) if day is None else F.coalesce(day, F.lit(UNDATED))
        ).alias(DAY)

    def holds(self, write_id: WriteId) -> bool:
        return self._version().holds(write_id)

    def untouched_days(self) -> list[str]:
        """Return the day partitions that the latest write did not rewrite."""
        version = self._version()
        return sorted(
            day for day, number in version.days.items() if number < version.number
        )

    def read_or_empty(self) -> DataFrame:
        return self.read_stored().drop(DAY, *self._hidden)

    def read_stored(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including ``day`` and the hidden columns."""
        return self._rows(self._version(), days)

    def adopt(self) -> None:
        """Copy pre-existing plain Parquet data into day partitions to enable pruning."""
        if self.exists():
            self._by_day(self._version())

    def replace(
        self, df: DataFrame, write_id: WriteId, days: Collection[str] | None = None
    ) -> None:
        """Overwrite the given day partitions (the whole table by default) with ``df``."""
        version = self._version()
        if not version.holds(write_id):
            self._store(version, self._dated(df), write_id, days)

    def merge(
        self,
        source: DataFrame,
        write_id: WriteId,
        replace_if: Column | None = None,
        keep_if: Column | None = None,
    ) -> None:
        """Upsert ``source``, which must have unique keys, creating the table if needed.

        See :func:`railhouse.operators.merge.upsert` for ``replace_if``. Merged rows that do not
        satisfy ``keep_if`` are deleted.
        """
        version, source = self._version(), self._dated(source)
        if version.holds(write_id):
            return

        def commit_upsert(
            base: _Version, days: list[str] | None, strategy: str | None = None
        ) -> None:
            df = upsert(self._rows(base, days), source, self.key, replace_if, strategy)
            self._store(
                base, df if keep_if is None else df.where(keep_if), write_id, days
            )

        if not self.exists():
            commit_upsert(version, None)
            return
        with cached(source):
            strategy = choose_join_strategy(source.select(*self.key))
            base = self._by_day(version)
            days = self._days_to_rewrite(
                base, source, strategy, search_all=version.number == 0
            )
            commit_upsert(base, days, strategy)

    def delete(self, df: DataFrame, write_id: WriteId) -> None:
        """Delete rows by key. ``df`` must have the key and the columns used to derive ``day``."""
        version = self._version()
        if not version.holds(write_id):
            keys_df = df.select(*self.key)
            strategy = choose_join_strategy(keys_df)
            days = (
                self._days_to_rewrite(version, df, strategy) if version.number else None
            )
            remaining_df = self._rows(version, days).join(
                keys_df.hint(strategy), self.key, "left_anti"
            )
            self._store(version, remaining_df, write_id, days)

    @contextmanager
    def taking_out(self, condition: Column, write_id: WriteId) -> Iterator[DataFrame]:
        """Yield the rows matching ``condition`` and delete them if the block succeeds.

        The affected partitions are filtered without a join. If the table changed in the meantime,
        the rows are deleted by key instead, preserving new keys that also match the condition.
        """
        version = self._version()
        to_delete_df = self._rows(version, None).where(condition)
        yield to_delete_df
        if version.holds(write_id) or not (
            affected_days := collect_distinct_days(to_delete_df)
        ):
            return
        if self._version() != version:
            self.delete(to_delete_df, write_id)
            return
        days = affected_days if version.number else None
        remaining_df = self._rows(version, days).where(~condition.eqNullSafe(True))
        self._store(version, remaining_df, write_id, days)

    def _version(self) -> _Version:
        name = self.root.last_name(f"{_VERSION}=*")
        return (
            _Version(**(self.root / name / _VERSION_NOTE).read_note())
            if name
            else _Version()
        )

    def _by_day(self, version: _Version) -> _Version:
        """Return a day-partitioned version with the same rows, writing one if needed."""
        if version.number:
            return version
        return self._store(version, self._rows(version, None), WriteId(), None)

    def _days_to_rewrite(
        self, version: _Version, df: DataFrame, strategy: str, search_all: bool = False
    ) -> list[str]:
        """Return the day partitions that the rows of ``df`` map to or that contain their keys.

        Keys are looked up in the undated partition, or in all partitions if ``search_all`` is set.
        The join uses only key hashes, since a collision merely rewrites one extra partition.
        """
        key_columns = (
            F.col(name).cast(self.schema[name].dataType) for name in self.key
        )
        key_hash = F.xxhash64(*key_columns).alias("digest")
        target_df = self._rows(version, None if search_all else [UNDATED.isoformat()])
        source_hashes_df = df.select(key_hash).hint(strategy)
        matched_df = target_df.select(key_hash, DAY).join(
            source_hashes_df, "digest", "left_semi"
        )
        return collect_distinct_days(df.select(self._day).union(matched_df.select(DAY)))

    def _dated(self, df: DataFrame) -> DataFrame:
        """Add ``day`` to new rows. Stored rows keep theirs, as it can be expensive to compute."""
        return df.select(*self.schema.names, self._day)

    def _rows(self, version: _Version, days: Collection[str] | None) -> DataFrame:
        if version.number == 0:
            base_df = self._load(
                [*self._base_paths(), *self.root.data_paths()], self.schema
            )
            df = self._dated(base_df)
            return (
                df if days is None else df.where(F.col(DAY).cast("string").isin(*days))
            )
        selected_days = [day for day in version.days if days is None or day in days]
        folders = [
            f"{_folder_name(version.days[day])}/{DAY}={day}" for day in selected_days
        ]
        schema = StructType([*self.schema]).add(DAY, "date")
        return self._load_partitions(folders, schema).drop(_VERSION)

    def _store(
        self,
        previous: _Version,
        df: DataFrame,
        write_id: WriteId,
        days: Collection[str] | None,
    ) -> _Version:
        number, days = previous.number + 1, previous.days if days is None else days
        with (self.root / _folder_name(number)).staged() as staging:
            dated_df = df.select(*self.schema.names, DAY)
            # Rebalancing splits large partitions across tasks and writes small ones as one file.
            dated_df.hint("rebalance", DAY).write.partitionBy(DAY).parquet(staging.path)
            written_days = {
                name.removeprefix(f"{DAY}=") for name in staging.names(f"{DAY}=*")
            }
            if conflicting_days := sorted(
                written_days.difference(days) & previous.days.keys()
            ):
                raise ValueError(
                    f"Rows fall on days that are not being replaced: {conflicting_days}"
                )
            unchanged_days = {
                day: day_version
                for day, day_version in previous.days.items()
                if day not in days
            }
            writers = {**previous.writers, write_id.writer: write_id.sequence}
            version = _Version(
                number, unchanged_days | dict.fromkeys(written_days, number), writers
            )
            (staging / _VERSION_NOTE).write_note(asdict(version))
        return version
