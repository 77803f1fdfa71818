"""Column and projection helpers that have no built-in Spark equivalent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so Spark cannot inline it into each filter."""
    return df.withColumn(name, F.explode(F.array(value)))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_cols = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_cols:
        name += "_"
    return name


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, filling those missing from ``df`` with nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            (
                f"`{field.name}`"
                if field.name in existing_cols
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            )
            for field in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)
