"""Tests for the core job that ingests files into the zones. The patient names are synthetic."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    CSV_HEADER,
    VALID_RECORD,
    collect_multiset,
    to_csv_text,
    list_data_files,
    dies_in,
    make_df,
    make_record,
    uploads,
    write_files,
)
from vigilake.plans.ingest import RunCounts, ingest, ingest_folder, route_records
from vigilake.schema import PROCESSED_COLUMNS, QUARANTINE_COLUMNS
from vigilake.sources.deliveries import from_uploads

VALID_LINE = ",".join(VALID_RECORD.values())
MIXED_VALIDITY_CSV = to_csv_text(
    VALID_RECORD,
    VALID_RECORD,
    make_record(study_id="0047"),
    make_record(severity="mild"),
)


def test_routes_records_and_bad_header_does_not_block_other_files(
    spark, tmp_path, caplog
):
    raw_dir = write_files(
        tmp_path / "raw",
        {
            "a.csv": MIXED_VALIDITY_CSV,
            "broken.csv": MIXED_VALIDITY_CSV.replace("severity", "grade"),
        },
    )
    with caplog.at_level(logging.INFO, "vigilake"):
        run = ingest_folder(
            spark, raw_dir, str(tmp_path / "processed"), str(tmp_path / "quarantine")
        )

    assert run.counts == RunCounts(valid=3, invalid=1, bad_headers=1)
    assert collect_multiset(
        run.zones.read(), "zone", "study_id", "validation_error"
    ) == {
        ("processed", "S1", None): 2,
        ("processed", "0047", None): 1,
        ("quarantine", "S1", "Invalid severity value: 'mild'"): 1,
    }
    assert len(collect_multiset(run.zones.read(), "ingestion_timestamp")) == 1
    file_stats = collect_multiset(
        run.files, "status", "valid_records", "invalid_records"
    )
    assert file_stats == {("usable", 3, 1): 1, ("bad_header", 0, 0): 1}
    assert collect_multiset(run.zones.rejected_files.read(), "missing_columns") == {
        ("severity",): 1
    }
    assert "4 records, 3 valid, 1 invalid" in caplog.text
    assert "broken.csv (missing: severity" in caplog.text


def test_zones_are_plain_snappy_parquet_without_extra_columns(spark, zones):
    csv_text = (
        f"{CSV_HEADER},patient_name\n{VALID_LINE},Made Up\n{VALID_LINE.lower()},Made Up"
    )
    ingest(from_uploads(uploads(spark, csv_text)), zones)

    (processed_file,), (quarantine_file,) = list_data_files(
        zones.processed.root.path
    ), list_data_files(zones.quarantine.root.path)
    assert processed_file.parent.name == "study_id=S1"
    assert {*pq.read_schema(processed_file).names, "study_id"} == set(PROCESSED_COLUMNS)
    assert pq.read_schema(quarantine_file).names == list(QUARANTINE_COLUMNS)
    assert (
        pq.read_metadata(processed_file).row_group(0).column(0).compression == "SNAPPY"
    )


@pytest.mark.parametrize(
    "files",
    [{}, {"zero.csv": "", "header.csv": CSV_HEADER}],
    ids=["no files", "empty files"],
)
def test_empty_input_succeeds_and_writes_nothing(spark, tmp_path, files):
    raw_dir = write_files(tmp_path / "raw", files)
    run = ingest_folder(
        spark, raw_dir, str(tmp_path / "processed"), str(tmp_path / "quarantine")
    )
    assert run.counts.total == run.zones.read().count() == 0
    assert list(tmp_path.iterdir()) == [Path(raw_dir)]


def test_valid_batch_writes_no_quarantine_files_and_new_runs_append(spark, zones):
    batch_df = make_df(spark, "processed_history", [make_record()])
    assert (
        route_records(batch_df, zones)
        == route_records(batch_df, zones)
        == RunCounts(valid=1, invalid=0)
    )
    assert zones.processed.read().count() == 2
    assert not zones.quarantine.root.exists()


def test_restart_completes_run_with_original_ingestion_timestamp(spark, zones):
    deliveries = from_uploads(uploads(spark, MIXED_VALIDITY_CSV, "a\nb"))
    with dies_in(zones.processed, "append"):
        ingest(deliveries, zones, "nightly")
    assert collect_multiset(zones.read(), "zone") == {("quarantine",): 1}

    assert ingest(deliveries, zones, "nightly").counts == RunCounts(3, 1, 1)
    files_before = list_data_files(zones.processed.root.path)
    assert ingest(deliveries, zones, "nightly").counts == RunCounts(3, 1, 1)

    assert list_data_files(zones.processed.root.path) == files_before
    assert collect_multiset(zones.read(), "zone") == {
        ("processed",): 3,
        ("quarantine",): 1,
    }
    assert len(collect_multiset(zones.read(), "ingestion_timestamp")) == 1
    assert zones.rejected_files.read().count() == 1


def test_reused_run_id_rejects_different_input_even_with_equal_counts(spark, zones):
    ingest(from_uploads(uploads(spark, to_csv_text(VALID_RECORD))), zones, "nightly")
    for different_csv in (
        MIXED_VALIDITY_CSV,
        to_csv_text(make_record(adverse_event="Cough")),
        CSV_HEADER,
    ):
        with pytest.raises(ValueError, match="run id of their own"):
            ingest(from_uploads(uploads(spark, different_csv)), zones, "nightly")
    assert zones.read().count() == 1


def test_routing_retry_accepts_reordered_records_and_rejects_different_records(
    spark, zones
):
    rash, cough, fever = (
        make_record(adverse_event=event) for event in ("Rash", "Cough", "Fever")
    )
    for batch in ([rash, cough], [cough, rash]):
        route_records(make_df(spark, "processed_history", batch), zones, "nightly")
    with pytest.raises(ValueError, match="run id of their own"):
        route_records(
            make_df(spark, "processed_history", [rash, fever]), zones, "nightly"
        )
    assert zones.read().count() == 2


def test_invalid_partition_values_are_quarantined_without_blocking_other_studies(
    spark, zones
):
    valid_ids = ["S1", "x" * 246, "/" * 82]
    invalid_ids = ["x" * 300, "/" * 83, "é" * 124, "__HIVE_DEFAULT_PARTITION__"]
    ingest(
        from_uploads(
            uploads(
                spark,
                to_csv_text(
                    *(make_record(study_id=study) for study in valid_ids + invalid_ids)
                ),
            )
        ),
        zones,
    )
    assert set(collect_multiset(zones.read(), "study_id", "validation_error")) == {
        *((study, None) for study in valid_ids),
        *(
            (study, f"study_id cannot name a folder: '{study}'")
            for study in invalid_ids
        ),
    }
