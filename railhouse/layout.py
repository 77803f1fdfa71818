"""Map the fields of a nested JSON message to table columns."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# Metadata columns carried with each message. Payload fields cannot use these reserved names.
ENVELOPE_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "message_timestamp",
    "json_value",
    "row_index",
)

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|\W+")


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields. Unlike parsing a DDL string, this needs no SparkSession."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``operatorUICCode`` to ``operator_uic_code``."""
    return _WORD_BOUNDARY.sub("_", name).strip("_").lower() or "field"


@dataclass(frozen=True)
class MessageLayout:
    """The JSON and column schemas of a message with one array of objects to flatten.

    The schemas have the same fields in the same order, so either can be cast to the other.
    """

    json_schema: StructType
    column_schema: StructType
    array_column: str

    @classmethod
    def of(
        cls,
        json_schema: StructType,
        array_field: str,
        name_overrides: Mapping[str, str] | None = None,
    ) -> MessageLayout:
        """Build a layout with snake case column names, or ``name_overrides`` by dotted JSON path.

        Name collisions, including those that only arise after flattening, get a numeric suffix:
        ``TrainNumber`` after ``trainNumber`` becomes ``train_number_2``.
        """
        namer = _ColumnNamer(array_field, name_overrides or {})
        column_schema = namer.name(json_schema, "", set(ENVELOPE_COLUMNS))
        return cls(
            json_schema,
            column_schema,
            column_schema.names[json_schema.names.index(array_field)],
        )

    @property
    def parent_columns(self) -> list[str]:
        """The columns that are repeated on each flattened row of a message."""
        return [name for name in self.column_schema.names if name != self.array_column]

    @property
    def element_schema(self) -> StructType:
        """The column schema of a single array element."""
        return self.column_schema[self.array_column].dataType.elementType

    def only(self, columns: Collection[str]) -> MessageLayout:
        """Prune the layout to the given parent and element columns, so the parser skips the rest."""
        unknown_columns = set(columns) - {
            *self.column_schema.names,
            *self.element_schema.names,
        }
        if unknown_columns:
            raise ValueError(f"The message has no fields {sorted(unknown_columns)}")
        field_indices = [
            i for i, name in enumerate(self.element_schema.names) if name in columns
        ]
        if not field_indices and self.array_column in columns:
            field_indices = [0]

        def prune_schema(schema: StructType) -> StructType:
            pruned = StructType()
            for column, field in zip(self.column_schema.names, schema):
                if column == self.array_column and field_indices:
                    element_type = field.dataType.elementType
                    pruned.add(
                        field.name,
                        ArrayType(StructType([element_type[i] for i in field_indices])),
                    )
                elif column in columns:
                    pruned.add(field)
            return pruned

        return MessageLayout(
            prune_schema(self.json_schema),
            prune_schema(self.column_schema),
            self.array_column,
        )


@dataclass(frozen=True)
class _ColumnNamer:
    array_field: str
    renamed: Mapping[str, str]

    def name(self, data_type: DataType, path: str, used_names: set[str]) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(self.name(data_type.elementType, path, used_names))
        if not isinstance(data_type, StructType):
            return data_type
        column_schema = StructType()
        for field in data_type:
            field_path = f"{path}.{field.name}" if path else field.name
            column = _reserve_unique_name(
                self.renamed.get(field_path) or snake_case(field.name), used_names
            )
            namespace = used_names if field_path == self.array_field else set()
            column_schema.add(column, self.name(field.dataType, field_path, namespace))
        return column_schema


def _reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    name = next(name for name in candidates if name not in used_names)
    used_names.add(name)
    return name
