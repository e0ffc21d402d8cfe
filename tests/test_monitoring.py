"""Tests for the monitoring and screening queries, using small inputs with hand-computed results."""

import math

import pyarrow.parquet as pq
import pytest

from tests.support import (
    CSV_HEADER,
    BASE_TIMESTAMP,
    VALID_RECORD,
    make_arrow_table,
    timestamp_at,
    collect_multiset,
    to_csv_text,
    make_record,
    make_upload_notification,
)
from vigilake.queries import cleansing, quarantine, safety, uploads


@pytest.fixture
def tables(tmp_path):
    def write_tables(**rows_by_table: list[dict]) -> str:
        for name, rows in rows_by_table.items():
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def make_object_key(file_name: str) -> str:
    return f"raw/adverse_events/{file_name}"


def make_upload(
    file_id: int, file_name: str, hours: int = 0, content: str = ""
) -> dict:
    return {
        "file_id": file_id,
        "object_key": make_object_key(file_name),
        "landed_at": timestamp_at(hours=hours),
        "content": content,
    }


def run(
    run_id: int, file_name: str, state: str, hours: int = 1, seconds: int | None = None
) -> dict:
    timestamps = {
        "started_at": timestamp_at(hours=hours),
        "ended_at": seconds and timestamp_at(hours=hours, seconds=seconds),
    }
    return {
        "run_id": run_id,
        "object_key": make_object_key(file_name),
        "run_state": state,
        **timestamps,
    }


def test_notifications_and_runs_match_latest_preceding_upload_by_object_key(
    spark, tables
):
    data_dir = tables(
        raw_files=[
            make_upload(1, "a"),
            make_upload(2, "a", hours=5),
            make_upload(3, "b"),
            make_upload(4, "c"),
            make_upload(5, "d"),
        ],
        trigger_events=[
            make_upload_notification(1, make_object_key("a"), BASE_TIMESTAMP),
            *[make_upload_notification(2, make_object_key("a"), timestamp_at(hours=5))]
            * 2,
        ],
        job_runs=[
            run(1, "a", "FAILED"),
            run(2, "a", "SUCCEEDED", hours=2, seconds=30),
            run(3, "b", "TIMEOUT"),
            run(4, "c", "RUNNING"),
            run(5, "d", "SUCCEEDED", hours=-1),
        ],
    )
    assert set(
        collect_multiset(
            uploads.trace_uploads(spark, data_dir),
            "file_id",
            "notifications",
            "runs",
            "ingested_at",
            "stage",
        )
    ) == {
        (1, 1, 2, timestamp_at(hours=2, seconds=30), "ingested"),
        (2, 1, 0, None, "notified"),
        (3, 0, 1, None, "failed"),
        (4, 0, 1, None, "running"),
        (5, 0, 0, None, "landed"),
    }


def test_run_health_excludes_running_jobs_from_success_rate(spark, tables):
    duration_by_state = {
        "SUCCEEDED": 10,
        "STOPPED": 20,
        "TIMEOUT": 600,
        "RUNNING": None,
    }
    runs = [
        run(run_id, "a", state, seconds=seconds)
        for run_id, (state, seconds) in enumerate(duration_by_state.items())
    ]
    assert set(
        collect_multiset(
            uploads.ingest_run_health(
                spark, tables(job_runs=[*runs, run(9, "a", "RUNNING", hours=12)])
            )
        )
    ) == {
        (BASE_TIMESTAMP.date(), 4, 1, 2, 1, 33.33, 210.0, 600.0),
        (timestamp_at(days=1).date(), 1, 0, 0, 1, None, None, None),
    }


def test_header_layouts_ignore_case_but_not_order(spark, tables):
    csv_texts = [
        to_csv_text(VALID_RECORD),
        to_csv_text(VALID_RECORD).upper(),
        f"note,{CSV_HEADER}\nx",
        "a,b\n1,2",
        CSV_HEADER,
    ]
    data_dir = tables(
        raw_files=[
            make_upload(index, str(index), index, text)
            for index, text in enumerate(csv_texts)
        ]
    )
    assert set(collect_multiset(uploads.header_layouts(spark, data_dir))) == {
        (CSV_HEADER, "usable", 2, BASE_TIMESTAMP, timestamp_at(hours=1)),
        (
            f"note,{CSV_HEADER}",
            "usable",
            1,
            timestamp_at(hours=2),
            timestamp_at(hours=2),
        ),
        (None, "bad_header", 1, timestamp_at(hours=3), timestamp_at(hours=3)),
    }


def test_turnaround_is_measured_from_first_quarantine_to_first_correction(
    spark, tables
):
    def make_correction(severity, days):
        return make_record(
            severity=severity,
            correction_id=days,
            field_name="severity",
            corrected_at=timestamp_at(days=days),
        )

    quarantined = [
        make_record(severity=severity, ingestion_timestamp=timestamp_at(days=days))
        for severity, days in zip("aabcd", (0, 3, 0, 0, 0))
    ]
    corrections = [
        make_correction("a", 4),
        make_correction("a", 9),
        make_correction("b", 1),
        make_correction("c", 10),
    ]
    data_dir = tables(
        quarantine_history=quarantined, quarantine_corrections=corrections
    )
    columns = (
        "study_id",
        "corrected_records",
        "mean_days",
        "median_days",
        "p90_days",
        "max_days",
    )
    assert collect_multiset(
        quarantine.correction_turnaround(spark, data_dir), *columns
    ) == {("S1", 3, 5.0, 4, 10, 10): 1}


def test_severities_conflict_only_on_same_report_date(spark, tables):
    same_day = [make_record(), make_record(), make_record(severity="SEVERE")]
    cough = make_record(adverse_event="Cough")
    follow_up = [cough, cough | {"severity": "SEVERE", "report_date": "2024-02-01"}]
    result_df = cleansing.find_conflicting_severities(
        spark, tables(processed_history=same_day + follow_up)
    )
    columns = ("adverse_event", "mildest_severity", "worst_severity", "reports")
    assert collect_multiset(result_df, *columns) == {("Rash", "MILD", "SEVERE", 3): 1}


def test_study_id_variants_map_to_most_frequent_spelling(spark, tables):
    study_ids = ["TRL-47", "TRL-47", "trl 47", "TRL-407", "0047", "47", "47"]
    result_df = cleansing.find_lookalike_studies(
        spark, tables(processed_history=[make_record(study_id=s) for s in study_ids])
    )
    assert set(collect_multiset(result_df)) == {
        ("TRL-47", 2, "TRL-47", 2),
        ("trl 47", 1, "TRL-47", 2),
        ("47", 2, "47", 2),
        ("0047", 1, "47", 2),
    }


def test_deadline_applies_only_to_first_report_of_each_case(spark, tables):
    reports = [
        ("Rash", "SEVERE", 20),
        ("Rash", "SEVERE", 30),
        ("Cough", "SEVERE", 21),
        ("Fever", "MILD", 6),
    ]
    reports += [("Fever", "LIFE_THREATENING", 31), ("Sepsis", "LIFE_THREATENING", 12)]
    history = [
        make_record(adverse_event=e, severity=s, report_date=f"2024-01-{day:02}")
        for e, s, day in reports
    ]
    assert set(
        collect_multiset(
            safety.reporting_deadline_compliance(
                spark, tables(processed_history=history)
            )
        )
    ) == {
        ("S1", "SEVERE", 15, 2, 1, 50.0),
        ("S1", "LIFE_THREATENING", 7, 1, 0, 100.0),
    }


def test_rising_terms_use_historical_case_share_as_baseline(spark, tables):
    cases = (
        [("Rash", 0)] * 2
        + [("Cough", 0)] * 38
        + [("Rash", 200)] * 16
        + [("Cough", 111)] * 4
    )
    history = [
        make_record(
            subject_id=f"SUB-{index:05}",
            adverse_event=term,
            ingestion_timestamp=timestamp_at(days=days),
        )
        for index, (term, days) in enumerate(cases)
    ]
    result_df = safety.rising_event_terms(spark, tables(processed_history=history))
    assert set(
        collect_multiset(
            result_df,
            "adverse_event",
            "expected_cases",
            "information_component",
            "signal",
        )
    ) == {
        ("Rash", 1.0, round(math.log2(16.5 / 1.5), 3), True),
        ("Cough", 19.0, round(math.log2(4.5 / 19.5), 3), False),
    }
