"""Parquet tables with atomic, idempotent appends, so jobs can be restarted safely.

Spark writes to a hidden staging folder that is renamed on completion, so readers never see a
partial write. Every write has an ID and is skipped if that ID is already committed. Existing
files are never overwritten or deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railhouse.operators.columns import empty_dataframe
from railhouse.sources.files import Location

# Partition column names.
DAY, WRITE = "day", "write_id"

_BASE_METADATA_FILE = "_base.json"


class MissingTableError(FileNotFoundError):
    """Raised when no table exists at the given location."""


@dataclass(frozen=True)
class WriteId:
    """An idempotency key, stable across restarts: a run or stream ID plus a sequence number."""

    writer: str = field(default_factory=lambda: uuid.uuid4().hex)
    sequence: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.writer):
            raise ValueError(f"{self.writer!r} cannot be part of a folder name")

    def __str__(self) -> str:
        return f"{self.writer}-{self.sequence:08d}"


class ParquetTable:
    """A Parquet file, or all Parquet files under a folder, read with a fixed schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema

    def exists(self) -> bool:
        return self.root.holds_data() or (self.root / _BASE_METADATA_FILE).exists()

    def start_from(self, parquet_path: str) -> None:
        """Initialize a new table with a read-only reference to existing plain Parquet data."""
        base = Location(self.spark, parquet_path)
        if not base.holds_data():
            raise MissingTableError(f"No table at {base}")
        if self.exists():
            raise FileExistsError(f"There is a table at {self.root} already")
        with (self.root / _BASE_METADATA_FILE).staged() as staging:
            staging.write_note(base.absolute())

    def is_plain_parquet(self) -> bool:
        """Return whether the table has no partition folders or metadata files from this library."""
        return self.root.last_name("{*=*,_*.json}") is None

    def read(self) -> DataFrame:
        """Return the table's current rows. Later writes do not affect the result."""
        if not self.exists():
            raise MissingTableError(f"No table at {self.root}")
        return self.read_or_empty()

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        table_paths = [self.root.path] if self.root.holds_data() else []
        return self._load([*self._base_paths(), *table_paths], self.schema)

    def _base_paths(self) -> list[str]:
        metadata_file = self.root / _BASE_METADATA_FILE
        return [metadata_file.read_note()] if metadata_file.exists() else []

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _load_partitions(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read subfolders, exposing ``column=value`` segments as partition columns for pruning."""
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(*((self.root / folder).path for folder in folders))


class AppendTable(ParquetTable):
    """An append-only table with one folder per write."""

    def holds(self, write_id: WriteId) -> bool:
        return self._folder(write_id).exists()

    def append(self, df: DataFrame, write_id: WriteId) -> None:
        """Append rows. Columns outside the table schema are readable via :meth:`read_write`."""
        if not self.holds(write_id):
            with self._folder(write_id).staged() as staging:
                self._write(df, staging.path)

    def read_write(
        self, write_id: WriteId, schema: StructType | None = None
    ) -> DataFrame:
        """Return the rows appended by the given write."""
        return self._load([self._folder(write_id).path], schema or self.schema)

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and new rows from the table's folder, excluding referenced base data."""
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.root.path, recursiveFileLookup=True)

    def _folder(self, write_id: WriteId) -> Location:
        return self.root / str(write_id)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)
