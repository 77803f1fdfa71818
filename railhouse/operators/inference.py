"""Infer the nested schema of JSON messages from the full dataset, without sampling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from railhouse.layout import MessageLayout, nullable_struct
from railhouse.operators.json_paths import KIND_BITS, Steps, path_tallies, path_text
from railhouse.operators.messages import stop_rows
from railhouse.schemas import (
    COLUMN_NAMES,
    DOUBLE,
    FLAG,
    LONG,
    TEXT,
    TIMETABLE_FIELD,
    TRAIN_JSON_SCHEMA,
)
from railhouse.scratch import checkpoint

# Default limits on a schema's path count and nesting depth. Anything beyond is read as JSON text.
SCHEMA_PATHS, SCHEMA_DEPTH = 1000, 16

_CONTAINER_BITS = KIND_BITS["struct"] | KIND_BITS["array"]
_TRAIN, _STOP = (), (TIMETABLE_FIELD, None)
_SCALAR_TYPES = {"boolean": FLAG, "string": TEXT, "bigint": LONG, "double": DOUBLE}


def _merged_type(kind_mask: Column) -> Column:
    """Resolve a bitmask to a type name. Mixed numbers widen to double, other mixes to string."""
    type_name = F.when(
        kind_mask == (KIND_BITS["bigint"] | KIND_BITS["double"]), "double"
    )
    for name, bit in KIND_BITS.items():
        type_name = type_name.when(kind_mask == bit, name)
    return type_name.otherwise("string")


def _aggregate_kinds_by_path(messages: DataFrame) -> DataFrame:
    aggs = F.bit_or("kinds").alias("kinds"), F.sum("messages").alias("messages")
    path_stats = path_tallies(messages).groupBy("steps").agg(*aggs)
    paths = checkpoint(path_stats.where(F.col("kinds") != 0))
    if paths.isEmpty():
        raise ValueError("Cannot infer a schema: the input holds no JSON object")
    return paths


def infer_field_types(messages: DataFrame) -> DataFrame:
    """Infer the merged ``data_type`` of every ``field_path`` that has a value in any message.

    A path with conflicting types becomes a string and its descendants are dropped. Raises
    ``ValueError`` if no message is a JSON object.
    """
    depth = F.size("steps")
    non_root_paths = _aggregate_kinds_by_path(messages).where(depth > 0)
    paths = non_root_paths.withColumn("field_path", path_text(F.col("steps")))

    def resolve_types(df: DataFrame) -> DataFrame:
        return df.groupBy("field_path").agg(
            _merged_type(F.bit_or("kinds")).alias("data_type")
        )

    kind_mask = F.col("kinds")
    has_conflict = (kind_mask.bitwiseAND(_CONTAINER_BITS) != 0) & (
        F.bit_count(kind_mask) > 1
    )
    merged_paths = paths.withColumn(
        "kinds", F.bit_or(kind_mask).over(Window.partitionBy("field_path"))
    )
    conflicts = merged_paths.where(has_conflict)
    # Check ancestors only at depths that have a type conflict, regardless of total nesting depth.
    conflict_depths = conflicts.agg(F.collect_set(depth)).first()[0]
    if not conflict_depths:
        return resolve_types(paths)
    conflict_descendants = (
        paths.withColumn("length", F.explode(F.lit(conflict_depths)))
        .where(F.col("length") < depth)
        .select("steps", F.slice("steps", 1, F.col("length")).alias("ancestor"))
        .join(
            conflicts.select(F.col("steps").alias("ancestor")), "ancestor", "left_semi"
        )
    )
    return resolve_types(
        paths.join(conflict_descendants.select("steps"), "steps", "left_anti")
    )


class _PathTree:
    """A tree of the most frequent JSON paths, limited by path count and depth."""

    def __init__(self, json_df: DataFrame, max_paths: int, max_depth: int) -> None:
        dummy_timestamp = F.lit("1970-01-01").cast("timestamp_ntz")
        paths = _aggregate_kinds_by_path(
            json_df.toDF("json_value").withColumn("message_timestamp", dummy_timestamp)
        )
        depth = F.size("steps")
        by_parent = paths.where(depth > 0).groupBy(
            F.slice("steps", 1, depth - 1).alias("steps")
        )
        top_paths = (
            paths.where(depth <= max_depth)
            .join(by_parent.agg(F.count("*").alias("members")), "steps", "left")
            .withColumn("kind", _merged_type(F.col("kinds")))
            .orderBy(F.desc("messages"), depth)
            .take(max_paths + 1)
        )
        # Paths tied on frequency and depth are either all included or all excluded.
        sort_keys = [(-path.messages, len(path.steps)) for path in top_paths]
        top_paths = (
            top_paths[: sort_keys.index(sort_keys[-1])]
            if len(top_paths) > max_paths
            else top_paths
        )

        self._members = {tuple(path.steps): path.members or 0 for path in top_paths}
        self._children: dict[Steps, dict[str | None, str]] = defaultdict(dict)
        for path in top_paths[1:]:
            self._children[tuple(path.steps[:-1])][path.steps[-1]] = path.kind

    def is_whole(self, path: Steps) -> bool:
        """Return whether the tree includes every member of the object or array at ``path``."""
        return self._members.get(path) == len(self._children[path])

    def struct(self, path: Steps) -> StructType:
        """Build a struct type from the included members of the object at ``path``."""
        names = sorted(name for name in self._children[path] if name is not None)
        return StructType(
            [StructField(name, self._data_type((*path, name))) for name in names]
        )

    def _data_type(self, path: Steps) -> DataType:
        kind = self._children[path[:-1]].get(path[-1])
        if kind == "array" and self.is_whole(path):
            return ArrayType(self._data_type((*path, None)))
        if kind == "struct" and self.is_whole(path) and self._children[path]:
            return self.struct(path)
        return _SCALAR_TYPES.get(kind, TEXT)


def infer_json_schema(
    df: DataFrame,
    column: str = "json_value",
    max_paths: int = SCHEMA_PATHS,
    max_depth: int = SCHEMA_DEPTH,
) -> StructType | MapType:
    """Infer a schema that lets ``from_json`` parse a string column's JSON objects losslessly.

    The schema includes up to ``max_paths`` of the most frequent paths, down to ``max_depth``
    levels. An object with members beyond these limits, such as one with dynamic keys, is read as
    JSON text, or as a map of strings at the top level. A nested object that is always empty is also
    read as JSON text. Raises ``ValueError`` if the column contains no JSON object.
    """
    tree = _PathTree(df.select(column), max_paths, max_depth)
    return tree.struct(()) if tree.is_whole(()) else MapType(TEXT, TEXT)


def extend_schema(declared: DataType, inferred: DataType) -> DataType:
    """Recursively append the fields found only in ``inferred`` to ``declared``."""
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(extend_schema(declared.elementType, inferred.elementType))
    if not (isinstance(declared, StructType) and isinstance(inferred, StructType)):
        return declared
    types = {field.name: field.dataType for field in declared}
    for field in inferred:
        types[field.name] = extend_schema(
            types.get(field.name, field.dataType), field.dataType
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _json_members_excluding(
    json_col: Column, excluded_names: Collection[str]
) -> Column:
    members = F.from_json(json_col, MapType(TEXT, TEXT))
    return F.map_filter(members, lambda name, _: ~name.isin(*excluded_names))


def infer_stop_rows(messages: DataFrame, max_paths: int = SCHEMA_PATHS) -> DataFrame:
    """Flatten messages into stop rows with a column for every field found.

    Declared fields keep their names and types, so a few mistyped values cannot turn a numeric
    column into a string for downstream consumers. If train or stop fields exceed ``max_paths``, the
    least frequent go into the maps ``_other_train_fields`` and ``_other_stop_fields``.
    """
    tree = _PathTree(messages.select("json_value"), max_paths, SCHEMA_DEPTH)
    timetable_schema = nullable_struct(
        **{TIMETABLE_FIELD: ArrayType(tree.struct(_STOP))}
    )
    schema = extend_schema(
        extend_schema(TRAIN_JSON_SCHEMA, timetable_schema), tree.struct(_TRAIN)
    )
    layout = MessageLayout.of(schema, TIMETABLE_FIELD, COLUMN_NAMES)
    json_col = F.col("json_value")
    if not tree.is_whole(_TRAIN):
        messages = messages.withColumn(
            "_other_train_fields", _json_members_excluding(json_col, schema.names)
        )
    if tree.is_whole(_STOP):
        return stop_rows(messages, layout=layout)

    raw_stops = F.from_json(
        json_col, nullable_struct(**{TIMETABLE_FIELD: ArrayType(TEXT)})
    )[TIMETABLE_FIELD]
    stops = stop_rows(
        messages.withColumn("_other_stop_fields", raw_stops), layout=layout
    )
    stop_json = F.get("_other_stop_fields", "row_index")
    timetable_type = schema[TIMETABLE_FIELD].dataType
    return stops.withColumn(
        "_other_stop_fields",
        _json_members_excluding(stop_json, timetable_type.elementType.names),
    )
