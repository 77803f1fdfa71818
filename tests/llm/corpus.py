"""Helpers for building small DataFrames of synthetic text for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id bigint, text string"
SOURCED_TEXTS_SCHEMA = "doc_id bigint, text string, source string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = """
    size count weight target copies rank lot node pivot bucket component key place label features
    words ids start id _id _rank _place _range _copies _doc_id _source _own _alias _address a.b
""".split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    if not records:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in _INTERNAL_COLUMN_NAMES})


def keeps_clashing_columns(rows: Sequence) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in _INTERNAL_COLUMN_NAMES
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sort_nulls_first(map(tuple, df.collect()))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed: int, count: int = 80) -> str:
    tokens = words(seed, count)
    sentences = (
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )
    return " ".join(sentences)


def make_junk(seed: int, count: int = 80) -> str:
    tokens = words(seed, count)
    return ("$$$ ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * count)[
        seed % 3
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")
