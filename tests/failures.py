"""Inject a failure at a write's commit step, after all of its data is on disk."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest.mock import patch

from railhouse.sources.files import Location


class InjectedFailure(OSError):
    """Simulates a node failure or a full disk."""


def failing_commit(table_path: str) -> AbstractContextManager:
    """Return a context manager that fails every commit to the table, so no write becomes visible."""
    original_rename = Location.rename

    def rename_or_fail(source: Location, target: Location) -> None:
        if target.path.startswith(table_path):
            raise InjectedFailure(target.path)
        original_rename(source, target)

    return patch.object(Location, "rename", rename_or_fail)
