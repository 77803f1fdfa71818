"""Test each named query against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from railhouse.catalog import get_reference_sql, discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
EXPECTED_SQL = {
    name: sql for name, query in QUERIES.items() if (sql := get_reference_sql(query))
}
# Queries that re-serialize JSON, so whitespace and escaping may differ.
JSON_REWRITE_QUERIES = ("publish_feed_messages", "stream_publish_feed")
# Queries that need at least one JSON object.
SCHEMA_INFERENCE_QUERIES = ("infer_message_schema", "flatten_with_inferred_schema")


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, any_data, name):
    json_cols = ("json_value",) if name in JSON_REWRITE_QUERIES else ()
    row_count = assert_matches_sql(
        QUERIES[name](spark, any_data), EXPECTED_SQL[name], any_data, json_cols
    )
    assert row_count > 0


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SCHEMA_INFERENCE_QUERIES]
)
def test_query_handles_empty_tables(spark, empty_data, name):
    result_df = QUERIES[name](spark, empty_data)
    if name in EXPECTED_SQL:
        assert_matches_sql(result_df, EXPECTED_SQL[name], empty_data)
    else:
        assert result_df.collect() == []


@pytest.mark.parametrize("name", SCHEMA_INFERENCE_QUERIES)
def test_inference_raises_on_empty_log(spark, empty_data, name):
    with pytest.raises(ValueError, match="no JSON object"):
        QUERIES[name](spark, empty_data)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
