"""Tests for the built-in queries on edge-case and empty input tables."""

import pytest
from vigilake.queries.registry import discover_queries
from vigilake.queries.sql import load_statements

QUERIES = discover_queries()
STATEMENTS = load_statements()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_sql_handles_edge_cases_across_partitions(
    spark, odd_tables, like_a_cluster, name
):
    QUERIES[name](spark, odd_tables).toArrow()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    expected_row_counts = {
        "field_profile": 6,
        "publish_saved_reports": 7,
        "rule_failure_counts": 11,
    }
    assert len(QUERIES[name](spark, empty_tables).collect()) == expected_row_counts.get(
        name, 0
    )
