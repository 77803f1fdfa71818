"""The named queries, and the SQL that states independently what most of them return.

A named query takes a session and a snapshot folder. Its SQL is written for DuckDB, over views
named like the snapshot's tables, and lies in the ``sql`` folder of the query's package. A first
line ``-- uses: a, b as c`` names other SQL files, which become common table expressions. The first
to claim a name keeps it, which lets a query give shared SQL another input.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "operators",
    "plans",
    "quality",
    "analytics",
    "network",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of each package's ``queries`` module."""
    modules = [import_module(f"railhouse.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(file_name: str) -> str:
    """An SQL file together with those that it uses, as one DuckDB statement."""
    bodies: dict[str, str] = {}

    def include(use: str) -> None:
        name, _, alias = use.partition(" as ")
        if (alias or name) in bodies:
            return
        body = _find_sql_files()[name].read_text(encoding="utf-8")
        if uses := re.match(r"-- uses: (.+)", body):
            for other in uses[1].split(", "):
                include(other)
        bodies[alias or name] = body

    include(file_name)
    tables = ",\n".join(f"{name} AS (\n{body})" for name, body in bodies.items())
    return f"WITH {tables}\nSELECT * FROM {file_name}"


def get_reference_sql(query: Query) -> str | None:
    """The statement that gives a named query's result, or None if SQL cannot state it."""
    return load_sql(query.__name__) if query.__name__ in _find_sql_files() else None
