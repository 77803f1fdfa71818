"""Strict JSON parsing for cases where Spark's defaults are too permissive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_flawed_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
# Group 2 is a number that Spark would round; group 1 is the text since the previous match.
_INEXACT_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING_LITERAL}|-?\d{{1,18}}+(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
# Detects any array element that is neither an object nor null, with occasional false positives.
_NON_OBJECT_ELEMENT = (
    rf'\[\s*+[^{{\]n]|[}}l]\s*+,\s*+(?:[^{{"n]|{_STRING_LITERAL}\s*+[,\]])'
)
# Matches the start of a string that would be mistaken for an object once unquoted.
_QUOTED_BRACE = r'"(?:\{|\\u007[bB])'


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _with_corrupt_record_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())])


def is_malformed_object(text: Column) -> Column:
    """Return whether non-blank text does not start with a complete JSON object. Never null."""
    return F.from_json(
        text, _with_corrupt_record_field(StructType()), _STRICT_JSON_OPTIONS
    )[_CORRUPT_RECORD_COLUMN].isNotNull()


def _is_struct_array(field: StructField) -> bool:
    is_array = isinstance(field.dataType, ArrayType)
    return is_array and isinstance(field.dataType.elementType, StructType)


def _with_string_elements(schema: StructType) -> StructType:
    string_array = ArrayType(StringType())
    return StructType(
        [
            StructField(f.name, string_array) if _is_struct_array(f) else f
            for f in schema
        ]
    )


def _parse_by_element(
    text: Column, json_schema: StructType, column_schema: StructType
) -> Column:
    """Parse a JSON object, handling its struct arrays one element at a time.

    Non-object elements become null. If the array were parsed in one pass, a single number or
    string element would null the entire array.
    """

    def parse_shallow(json_text: Column) -> Column:
        parsed = F.from_json(
            json_text, _with_string_elements(json_schema), _STRICT_JSON_OPTIONS
        )
        return parsed.cast(_with_string_elements(column_schema))

    def parse_struct_array(
        parsed_pair: Column, json_field: StructField, column_field: StructField
    ) -> Column:
        def parse_element(element: Column, masked_element: Column) -> Column:
            parsed = _parse_by_element(
                element,
                json_field.dataType.elementType,
                column_field.dataType.elementType,
            )
            return F.when(masked_element.startswith("{"), parsed)

        return F.zip_with(
            parsed_pair[0][column_field.name],
            parsed_pair[1][column_field.name],
            parse_element,
        )

    def parse_array_fields(parsed_pair: Column) -> Column:
        parsed = parsed_pair[0]
        for json_field, column_field in array_fields:
            parsed = parsed.withField(
                f"`{column_field.name}`",
                parse_struct_array(parsed_pair, json_field, column_field),
            )
        return parsed

    array_fields = [
        pair for pair in zip(json_schema, column_schema) if _is_struct_array(pair[0])
    ]
    if not array_fields:
        return parse_shallow(text)
    parsed_masked = parse_shallow(F.regexp_replace(text, _QUOTED_BRACE, '"_'))
    return _bind_once(F.array(parse_shallow(text), parsed_masked), parse_array_fields)


def parse_object(
    text: Column, json_schema: StructType, column_schema: StructType
) -> Column:
    """Parse a JSON object into a ``column_schema`` struct, plus an internal corrupt record field.

    A type mismatch nulls only the affected field or element. Malformed JSON nulls all fields,
    whereas Spark would keep those parsed before the error. Spark flags both cases as corrupt
    records, so only flagged records are reparsed to tell them apart.
    """
    parse_schema = _with_corrupt_record_field(json_schema)
    output_schema = _with_corrupt_record_field(column_schema)

    def handle_corrupt_record(parsed: Column) -> Column:
        corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
        result = F.when(corrupt_record.isNull(), parsed).when(
            is_malformed_object(corrupt_record), None
        )
        if any(map(_is_struct_array, json_schema)):
            reparsed = _parse_by_element(
                corrupt_record, parse_schema, output_schema
            ).cast(parse_schema)
            result = result.when(corrupt_record.rlike(_NON_OBJECT_ELEMENT), reparsed)
        return result.otherwise(parsed)

    return _bind_once(
        F.from_json(text, parse_schema, _STRICT_JSON_OPTIONS), handle_corrupt_record
    ).cast(output_schema)


def _parse_array_elements(text: Column) -> Column:
    """Return the elements of a JSON array with strings unquoted, or null if it is not a valid array.

    Spark stops parsing at the closing bracket. Wrapping the text in an outer array that ends with
    a sentinel forces it to continue, so trailing content is detected.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(",["), sentinel, F.lit("]]"))
    return _bind_once(
        F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS),
        lambda parts: F.when(
            (F.size(parts) == 2) & (F.get(parts, 1) == F.array(sentinel)),
            F.get(parts, 0),
        ),
    )


def _to_json_string(text: Column) -> Column:
    return F.regexp_replace(F.to_json(F.array(text)), r"\A\[|\]\z", "")


def _extract_json_elements(text: Column) -> Column:
    """Like :func:`_parse_array_elements`, but return each element as JSON text.

    In the rare case that an array contains non-objects, it is reparsed with all strings emptied
    to identify the elements that need to be requoted.
    """
    has_only_objects = F.from_json(
        text, "array<struct<>>", _STRICT_JSON_OPTIONS
    ).isNotNull()
    masked_elements = _parse_array_elements(
        F.regexp_replace(text, _STRING_LITERAL, '""')
    )

    def to_json_elements(elements: Column) -> Column:
        requoted = F.zip_with(
            elements,
            masked_elements,
            lambda element, masked: F.when(
                masked == "", _to_json_string(element)
            ).otherwise(element),
        )
        json_elements = F.when(
            elements.isNull() | has_only_objects, elements
        ).otherwise(requoted)
        return F.transform(
            json_elements, lambda element: F.coalesce(element, F.lit("null"))
        )

    return _bind_once(_parse_array_elements(text), to_json_elements)


def split_array(text: Column) -> Column:
    """Split a JSON array into the JSON text of each element; null if it is not a valid array.

    Field order, duplicate keys and numeric precision are preserved. To avoid rounding, numbers
    other than small integers pass through the parser as strings, prefixed with a hash of the full
    text that is unlikely to collide with any string in the input.
    """

    def split_with_marker(marker: Column) -> Column:
        replacement = F.concat(F.lit('$1"'), marker, F.lit('$2"'))
        marked_number_pattern = F.concat(F.lit('"'), marker, F.lit('([^"]++)"'))

        def restore_numbers(element: Column) -> Column:
            restored = F.regexp_replace(element, marked_number_pattern, "$1")
            return F.when(element.contains(marker), restored).otherwise(element)

        elements = _bind_once(
            F.regexp_replace(text, _INEXACT_NUMBER, replacement), _extract_json_elements
        )
        return F.transform(elements, restore_numbers)

    return _bind_once(
        F.concat(F.lit("#"), F.xxhash64(text).cast("string"), F.lit("#")),
        split_with_marker,
    )
