"""Tests that the standard reports are sorted correctly and avoid unnecessary reads and shuffles."""

import re

import pytest

from tests.support import timestamp_at, collect_dicts, get_final_plan
from vigilake.operators import validation
from vigilake.queries.registry import discover_queries
from vigilake.sources.tables import read_table

QUERIES = discover_queries()

EXPECTED_SORT_ORDERS = {
    "newest_valid_records": ("ingestion_timestamp", True),
    "quarantine_audit": ("ingestion_timestamp", True),
    "high_severity_events": ("onset_date", True),
    "life_threatening_events": ("onset_date", False),
    "study_partition_check": ("study_id", False),
    "quarantine_error_summary": ("record_count", True),
    "quality_ratio_per_run": ("run_window", True),
}


@pytest.mark.parametrize("name", EXPECTED_SORT_ORDERS)
def test_report_has_expected_sort_order(spark, odd_tables, like_a_cluster, name):
    column, descending = EXPECTED_SORT_ORDERS[name]
    values = [row[column] for row in collect_dicts(QUERIES[name](spark, odd_tables))]
    assert values == sorted(values, reverse=descending)


def test_severity_counts_are_sorted_by_study_then_descending_count(
    spark, odd_tables, like_a_cluster
):
    rows = collect_dicts(QUERIES["events_by_study_severity"](spark, odd_tables))
    assert rows == sorted(rows, key=lambda row: (row["study_id"], -row["event_count"]))


def test_validation_avoids_python_udfs_shuffles_and_unused_columns(
    spark, sample_tables
):
    plan = get_final_plan(QUERIES["validate_records"](spark, sample_tables))
    assert not re.search("Python|Exchange|patient_name", plan)


@pytest.mark.parametrize(
    "stage", [validation.failing, validation.violations, validation.counts_per_file]
)
def test_rule_codegen_stays_within_jit_method_size_limit(
    spark, sample_tables, configure, capsys, stage
):
    configure({"spark.sql.adaptive.enabled": "false"})
    stage(read_table(spark, sample_tables, "raw_adverse_events")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_filters_and_projections_are_pushed_down(spark, sample_tables):
    assert "EqualTo(severity,LIFE_THREATENING)" in get_final_plan(
        QUERIES["life_threatening_events"](spark, sample_tables)
    )
    counts_df = QUERIES["events_by_study_severity"](spark, sample_tables)
    assert "ReadSchema: struct<study_id:string,severity:string>" in get_final_plan(
        counts_df
    )


def test_newest_records_query_avoids_global_sort(spark, sample_tables):
    plan = get_final_plan(QUERIES["newest_valid_records"](spark, sample_tables))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
