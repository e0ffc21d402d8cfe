"""End-to-end tests for the CLI commands."""

import uuid

import pyarrow.parquet as pq
import pytest

from tests.support import (
    BASE_TIMESTAMP,
    VALID_RECORD,
    make_arrow_table,
    timestamp_at,
    collect_multiset,
    to_csv_text,
    make_record,
    make_upload_notification,
    write_files,
)
from vigilake.cli import EXIT_UNREADABLE_FILES, main

INVALID_RECORD = make_record(severity=" SEVERE")


@pytest.fixture
def cli(spark):
    original_database = spark.catalog.currentDatabase()
    yield lambda *args: main([str(arg) for arg in args], spark)
    spark.catalog.setCurrentDatabase(original_database)


@pytest.fixture
def folders(zones) -> list[str]:
    return [
        "--processed",
        zones.processed.root.path,
        "--quarantine",
        zones.quarantine.root.path,
    ]


@pytest.fixture
def tables(folders) -> list[str]:
    return [*folders, "--database", f"test_{uuid.uuid4().hex}"]


def test_ingest_release_compact_and_sql_commands(spark, cli, tables, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw",
        {"a.csv": to_csv_text(VALID_RECORD, INVALID_RECORD), "memo.txt": "Dear\nall"},
    )
    correction = INVALID_RECORD | {
        "correction_id": 1,
        "field_name": "severity",
        "new_value": "SEVERE",
        "corrected_at": BASE_TIMESTAMP,
    }
    pq.write_table(
        make_arrow_table("quarantine_corrections", [correction]),
        tmp_path / "fixes.parquet",
    )

    assert cli("ingest", "--input", raw_dir, *tables) == EXIT_UNREADABLE_FILES
    assert cli("release", "--corrections", tmp_path / "fixes.parquet", *tables) == 0
    assert cli("compact", *tables) == 0

    summary_query = """
        SELECT (SELECT count(*) FROM processed_adverse_events) AS accepted,
            (SELECT count(*) FROM quarantine_adverse_events) AS quarantined,
            (SELECT max(days_to_report) FROM high_severity_events) AS slowest,
            (SELECT max(year(onset_date)) FROM processed_typed) AS year
    """
    assert cli("sql", summary_query, *tables, "--output", tmp_path / "answer") == 0
    assert collect_multiset(spark.read.parquet(str(tmp_path / "answer"))) == {
        (2, 0, 1, 2024): 1
    }

    quoted_unit_query = """
        SELECT max(DATE_DIFF('day', DATE(onset_date), DATE(report_date))) AS slowest, 'day' AS unit
        FROM processed_adverse_events
    """
    assert cli("sql", quoted_unit_query, *tables, "--output", tmp_path / "lag") == 0
    assert collect_multiset(spark.read.parquet(str(tmp_path / "lag"))) == {
        (1, "day"): 1
    }


def test_runs_full_pipeline_and_exports_csv_report(
    spark, cli, folders, tables, tmp_path, capsys
):
    raw_dir = write_files(
        tmp_path / "raw", {"a.csv": to_csv_text(VALID_RECORD, INVALID_RECORD)}
    )
    assert (
        cli(
            "run",
            "--input",
            f"{raw_dir}/a.csv",
            *tables,
            "--results",
            tmp_path / "results",
        )
        == 0
    )
    assert "quality_ratio_per_run" in capsys.readouterr().out

    assert (
        cli(
            "report",
            "quarantine_audit",
            *folders,
            "--output",
            tmp_path / "audit",
            "--format",
            "csv",
        )
        == 0
    )
    assert collect_multiset(
        spark.read.csv(str(tmp_path / "audit"), header=True), "severity"
    ) == {(" SEVERE",): 1}


def test_notified_rerun_and_watch_commands_ingest_files(cli, zones, tables, tmp_path):
    object_key = "raw/adverse_events/a.csv"
    csv_text = to_csv_text(VALID_RECORD)
    inputs = {
        "raw_files": {
            "file_id": 1,
            "object_key": object_key,
            "landed_at": BASE_TIMESTAMP,
            "content": csv_text,
        },
        "trigger_events": make_upload_notification(1, object_key, BASE_TIMESTAMP),
        "job_runs": {
            "run_id": 1,
            "object_key": object_key,
            "started_at": BASE_TIMESTAMP,
            "run_state": "TIMEOUT",
        },
    }
    for name, row in inputs.items():
        pq.write_table(make_arrow_table(name, [row]), tmp_path / name)

    assert (
        cli(
            "notified",
            "--events",
            tmp_path / "trigger_events",
            "--uploads",
            tmp_path / "raw_files",
            *tables,
        )
        == 0
    )
    assert (
        cli(
            "rerun",
            "--runs",
            tmp_path / "job_runs",
            "--uploads",
            tmp_path / "raw_files",
            *tables,
        )
        == 0
    )
    raw_dir = write_files(tmp_path / "raw", {"a.csv": csv_text})
    assert (
        cli("watch", "--input", raw_dir, "--checkpoint", tmp_path / "progress", *tables)
        == 0
    )
    assert zones.processed.read().count() == 3


def test_notifications_and_reruns_read_objects_from_storage_root(
    spark, cli, zones, tables, tmp_path
):
    keys = [f"raw/adverse_events/{name}.csv" for name in ("notified", "missed")]
    write_files(
        tmp_path / "storage/ae-raw-zone",
        {key: to_csv_text(make_record(adverse_event=key)) for key in keys},
    )
    (tmp_path / "events").mkdir()
    pq.write_table(
        make_arrow_table(
            "trigger_events", [make_upload_notification(1, keys[0], BASE_TIMESTAMP)]
        ),
        tmp_path / "events/1.parquet",
    )
    successful_run = {
        "run_id": 1,
        "object_key": keys[0],
        "started_at": timestamp_at(days=36_500),
        "run_state": "SUCCEEDED",
    }
    pq.write_table(make_arrow_table("job_runs", [successful_run]), tmp_path / "runs")

    common_args = ["--storage", tmp_path / "storage", *tables]
    assert (
        cli(
            "listen",
            "--events",
            tmp_path / "events",
            "--checkpoint",
            tmp_path / "progress",
            *common_args,
        )
        == 0
    )
    assert cli("notified", "--events", tmp_path / "events", *common_args) == 0
    assert [
        cli("rerun", "--runs", tmp_path / "runs", *common_args) for _ in range(2)
    ] == [0, 0]
    assert collect_multiset(zones.read(), "adverse_event") == {
        (key,): 1 for key in keys
    }


def test_reroute_audit_and_rollback_commands(
    spark, cli, zones, folders, tables, tmp_path
):
    raw_dir = write_files(
        tmp_path / "raw",
        {"a.csv": to_csv_text(VALID_RECORD, make_record(severity="FATAL"))},
    )
    assert cli("ingest", "--input", raw_dir, "--traceable", *tables) == 0
    assert cli("reroute", "--allow-severity", "FATAL", *tables) == 0
    assert (
        cli("audit", "--input", raw_dir, *folders, "--output", tmp_path / "audit") == 0
    )
    findings = collect_multiset(
        spark.read.parquet(str(tmp_path / "audit")), "zone", "finding"
    )
    assert findings == {("processed", "surplus"): 1, ("quarantine", "lost"): 1}

    ((file_id,),) = collect_multiset(
        zones.processed.with_stored_columns().read(), "file_id"
    )
    assert cli("rollback", file_id, *tables) == 0
    assert zones.read().count() == 0


def test_check_writes_no_files(cli, tmp_path, capsys):
    assert (
        cli(
            "check",
            "--input",
            write_files(tmp_path, {"a.csv": to_csv_text(VALID_RECORD, INVALID_RECORD)}),
        )
        == 0
    )
    assert "usable" in capsys.readouterr().out
    assert [path.name for path in tmp_path.iterdir()] == ["a.csv"]


def test_query_does_not_overwrite_existing_output(cli, sample_tables, tmp_path):
    args = (
        "query",
        "field_profile",
        "--data",
        sample_tables,
        "--output",
        tmp_path / "profile",
    )
    assert cli(*args) == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli(*args)
