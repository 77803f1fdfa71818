"""Path utilities for any Hadoop-compatible file system. I/O is for small metadata files only."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _java_class(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _path(self) -> Any:
        return self._java_class("Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str = "[^_.]*") -> list[str]:
        """Return sorted entry names matching a glob. The default skips entries Spark ignores."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(match.getPath().getName() for match in matches)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob, or None."""
        matches = self._files.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def holds_data(self) -> bool:
        """Return whether this is a file or a folder with at least one entry visible to Spark."""
        return self.is_file() or self.last_name("[^_.]*") is not None

    def data_paths(self) -> list[str]:
        """Return the absolute path of this file, or of each folder entry visible to Spark."""
        absolute_path = self.absolute()
        if self.is_file():
            return [absolute_path]
        return [f"{absolute_path}/{name}" for name in self.names()]

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a folder that is deleted when Spark exits. Fails if the path already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create_folder()
        self._files.deleteOnExit(self._path)

    def rename(self, target: Location) -> None:
        """Rename atomically. Fails if the target exists, so only one concurrent writer succeeds."""
        context = self._java_class("FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        no_options = self.spark.sparkContext._gateway.new_array(
            self._java_class("Options$Rename"), 0
        )
        context.rename(self._path, target._path, no_options)

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging location and rename it to this new path if the block succeeds."""
        if self.exists():
            raise FileExistsError(f"{self} exists; name a new location")
        parent = Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )
        staging = parent / f"_draft-{uuid.uuid4().hex}"
        yield staging
        staging.rename(self)

    def write_note(self, content: Any) -> None:
        """Write a small value to a new JSON file."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_note(self) -> Any:
        return json.loads(self.read_bytes())

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
