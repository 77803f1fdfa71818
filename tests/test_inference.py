"""Test schema inference from messages and drift from the declared schema.

All messages, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railhouse.operators.inference import (
    infer_field_types,
    infer_json_schema,
    infer_stop_rows,
)
from railhouse.operators.queries import flatten_stop_rows, flatten_with_inferred_schema
from tests.builders import messages, stop, train, collect_sorted


def test_types_are_merged_across_messages(spark):
    log_df = messages(
        spark,
        {
            "whole": 1,
            "number": 1,
            "huge": 1,
            "mixed": {"below": 1},
            "unset": None,
            "list": [],
        },
        {
            "whole": None,
            "number": 1.5,
            "huge": 2**63,
            "mixed": True,
            "Whole": [[False]],
        },
        '[{"in_array": 1}]',
        '{"not_json": NaN}',
    )
    assert dict(collect_sorted(infer_field_types(log_df))) == {
        "whole": "bigint",
        "number": "double",
        "huge": "double",
        "mixed": "string",
        "list": "array",
        "Whole": "array",
        "Whole[]": "array",
        "Whole[][]": "boolean",
    }


def test_infers_schema_from_any_string_column(spark):
    log_df = messages(spark, {"a": [{"b": 1}], "c": {}}, {"a": [{"d": "x"}]})
    schema = infer_json_schema(log_df.selectExpr("json_value AS body"), "body")
    assert (
        schema.simpleString() == "struct<a:array<struct<b:bigint,d:string>>,c:string>"
    )


def test_inference_raises_without_json_objects(spark):
    with pytest.raises(ValueError, match="no JSON object"):
        infer_json_schema(messages(spark, None, "[1]", "text"))


def test_field_names_are_preserved_by_both_traversal_paths(spark):
    fields = {
        "a": 1.0,
        "A": 1,
        "": True,
        "x: STRING, `y>": "",
        "é\n": {"7": [{"b": 1}, {"B": ""}]},
    }
    uniform_df, mixed_df = (
        infer_field_types(messages(spark, fields | {"z": z})) for z in ([""], [1, ""])
    )
    assert (
        dict(collect_sorted(uniform_df))
        == dict(collect_sorted(mixed_df))
        == {
            "a": "double",
            "A": "bigint",
            "": "boolean",
            "x: STRING, `y>": "string",
            "é\n": "struct",
            "é\n.7": "array",
            "é\n.7[]": "struct",
            "é\n.7[].b": "bigint",
            "é\n.7[].B": "string",
            "z": "array",
            "z[]": "string",
        }
    )


def test_high_cardinality_field_names_fall_back_to_map_or_string(spark):
    wide_object = dict.fromkeys(map(str, range(10_001)), 1)
    assert (
        infer_json_schema(messages(spark, wide_object)).simpleString()
        == "map<string,string>"
    )

    typical = train(1, stop(side="left"), note={"by": "crew"})
    log_df = messages(
        spark,
        typical,
        typical,
        train(2, stop(**wide_object), note=wide_object, **wide_object),
    )
    overflow_sizes = F.size("_other_train_fields"), F.size("_other_stop_fields")
    note_size = F.size(F.json_object_keys("note"))
    actual = collect_sorted(
        infer_stop_rows(log_df).select(
            "train_number", "side", note_size, *overflow_sizes
        )
    )
    assert actual == [(1, "left", 1, 0, 0)] * 2 + [(2, None, 10_001, 10_001, 10_001)]


def test_new_fields_become_columns_and_declared_types_are_preserved(spark):
    log_df = messages(
        spark, train(1, stop(platformSide="left"), TrainNumber=5), train("x")
    )
    stops_df = infer_stop_rows(log_df)
    assert collect_sorted(
        stops_df, "train_number", "train_number_2", "platform_side"
    ) == [
        (None, None, None),
        (1, 5, "left"),
    ]


def test_flattening_matches_for_inferred_and_declared_schemas(spark, any_data):
    declared_df = flatten_stop_rows(spark, any_data)
    inferred_df = flatten_with_inferred_schema(spark, any_data)
    assert set(inferred_df.columns) > set(declared_df.columns)
    key = declared_df.columns[:3]
    assert (
        inferred_df.to(declared_df.schema).sort(key).collect()
        == declared_df.sort(key).collect()
    )
