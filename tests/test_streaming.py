"""Tests for streaming jobs across restarts, batch replays and late-arriving data."""

import os
from datetime import UTC, datetime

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
    list_data_files,
    dies_in,
    make_df,
    make_record,
    ingest_test_records,
    write_files,
)
from vigilake.sources.catalog import PROCESSED_TABLE, QUARANTINE_TABLE
from vigilake.sources.tables import stream_table
from vigilake.streaming.alerts import HighSeverityAlerts, MissedIngestAlerts
from vigilake.streaming.corrections import CorrectionStatus, stream_quarantine
from vigilake.streaming.ingest import watch_folder
from vigilake.streaming.reports import StreamingQualityRatio, StreamingSeverityCounts


class FileStreamSource:
    """A file-based streaming source for one table that tests can append to."""

    def __init__(self, spark, base_dir, table):
        self._folder = base_dir / table
        self._table = table
        self._folder.mkdir()
        self.stream = stream_table(spark, str(self._folder), table)

    def put(self, *rows, days_old=0):
        name = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(self._table, list(rows)), self._folder / f"_{name}"
        )
        os.utime(
            self._folder / f"_{name}",
            (datetime.now().timestamp() - days_old * 86_400,) * 2,
        )
        (self._folder / f"_{name}").rename(self._folder / name)


def corrupt_partition(table_path: str, partition: str) -> None:
    """Corrupt a partition's files so that any job that scans them fails."""
    files = [
        path for path in list_data_files(table_path) if path.parent.name == partition
    ]
    assert files
    for path in files:
        path.write_bytes(b"not Parquet")


@pytest.fixture
def records(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "raw_adverse_events")


@pytest.fixture
def home(tmp_path) -> str:
    return str(tmp_path / "job")


def test_ingests_each_file_exactly_once_on_batch_replay(zones, catalog, tmp_path, home):
    raw_dir = write_files(
        tmp_path / "raw",
        {
            "a.csv": to_csv_text(VALID_RECORD, make_record(severity="x")),
            "memo.txt": "Dear\nall",
        },
    )
    with dies_in(zones.processed, "append"):
        watch_folder(raw_dir, catalog, home)
    assert not catalog.exists()

    write_files(
        tmp_path / "raw",
        {
            "site/b.csv": f"outcome,{CSV_HEADER}\nONGOING,{','.join(VALID_RECORD.values())}"
        },
    )
    for _ in range(2):
        watch_folder(raw_dir, catalog, home, approved_columns=["outcome"])

    assert collect_multiset(catalog.read(PROCESSED_TABLE), "study_id", "outcome") == {
        ("S1", None): 1,
        ("S1", "ONGOING"): 1,
    }
    assert (
        catalog.read(QUARANTINE_TABLE).count()
        == zones.rejected_files.read().count()
        == 1
    )
    assert sorted(collect_multiset(zones.read(), "ingestion_timestamp").values()) == [
        1,
        2,
    ]


def test_late_record_is_counted_in_its_event_time_window(spark, records, home):
    ratio = StreamingQualityRatio(spark, home)
    records.put(make_record(), make_record(landed_at=timestamp_at(days=400)))
    with dies_in(ratio.table, "update", after_it=True):
        ratio.follow(records.stream)
    records.put(
        make_record(landed_at=timestamp_at(seconds=59)), make_record(severity=None)
    )
    ratio.follow(records.stream)

    expected = {
        (BASE_TIMESTAMP, 2, 1, 3, 66.67): 1,
        (timestamp_at(days=400), 1, 0, 1, 100.0): 1,
    }
    assert collect_multiset(ratio.read()) == expected
    ratio.table.consolidate()
    assert collect_multiset(ratio.read()) == expected


def test_replayed_batch_is_not_counted_twice(spark, records, home):
    counts = StreamingSeverityCounts(spark, home)
    counts.load(make_df(spark, "processed_history", [make_record()]))
    records.put(
        make_record(landed_at=timestamp_at(days=1)), make_record(subject_id="x")
    )
    with dies_in(counts.table, "replace", after_it=True):
        counts.follow(records.stream)
    records.put(
        make_record(landed_at=timestamp_at(days=-1)), make_record(study_id="S2")
    )
    counts.follow(records.stream)
    assert collect_multiset(counts.read()) == {
        ("S1", "MILD", 3, timestamp_at(days=1)): 1,
        ("S2", "MILD", 1, BASE_TIMESTAMP): 1,
    }


def test_reads_file_with_month_old_modification_time(spark, records, home):
    counts = StreamingSeverityCounts(spark, home)
    for days_old in (0, 30):
        records.put(make_record(), days_old=days_old)
        counts.follow(records.stream)
    assert collect_multiset(counts.read(), "event_count") == {(2,): 1}


def test_query_keeps_running_with_trigger_interval(spark, records, home):
    counts = StreamingSeverityCounts(spark, home)
    query = counts.follow(records.stream, interval="100 milliseconds")
    try:
        for expected_count in (1, 2):
            records.put(make_record())
            query.processAllAvailable()
            assert collect_multiset(counts.read(), "event_count") == {
                (expected_count,): 1
            }
    finally:
        query.stop()


def test_duplicate_records_raise_one_alert(spark, records, home):
    known, first, second = (
        make_record(severity="SEVERE", adverse_event=event)
        for event in ("Known", "First", "Second")
    )
    old_record = known | {"onset_date": "2020-03-01"}
    alerts = HighSeverityAlerts(spark, home)
    history_df = make_df(spark, "processed_history", [known, old_record])
    records.put(known, first, first, make_record(), second | {"subject_id": "x"})
    with dies_in(alerts.table, "append", after_it=True):
        alerts.follow(records.stream, history_df)
    assert collect_multiset(alerts.read(), "adverse_event") == {("First",): 1}

    corrupt_partition(alerts.known.table.root.path, "shelf=2020-03")
    for record in (second, first | {"landed_at": timestamp_at(days=900)}):
        records.put(record)
        alerts.follow(records.stream, history_df)
    assert collect_multiset(alerts.read(), "adverse_event", "days_to_report") == {
        ("First", 1): 1,
        ("Second", 1): 1,
    }


def test_applies_latest_correction_regardless_of_arrival_order(
    spark, zones, tmp_path, home
):
    invalid_record = make_record(severity=None)
    ingest_test_records(
        zones,
        invalid_record,
        invalid_record,
        invalid_record | {"onset_date": "2020-03-01"},
    )
    corrections = FileStreamSource(spark, tmp_path, "quarantine_corrections")
    status = CorrectionStatus(spark, home)

    def process_batch(*rows):
        corrections.put(*rows)
        status.follow(corrections.stream, stream_quarantine(zones))
        return collect_multiset(
            status.read(), "severity", "corrections", "remaining_error", "status"
        )

    def make_correction(day, value):
        return dict(
            invalid_record,
            correction_id=day,
            field_name="severity",
            new_value=value,
            corrected_at=timestamp_at(days=day),
        )

    assert process_batch(
        make_correction(2, "MILD"), make_correction(9, "MILD") | {"severity": ""}
    ) == {(None, 1, None, "resolved"): 1}
    corrupt_partition(status.quarantined.table.root.path, "shelf=2020-03")
    assert process_batch(make_correction(1, "wrong"), make_correction(2, "MILD")) == {
        (None, 2, None, "resolved"): 1
    }
    assert process_batch(make_correction(3, None)) == {
        (None, 3, "Missing required field: severity", "open"): 1
    }

    ingest_test_records(zones, make_record(severity=""))
    assert ("", 1, None, "resolved") in process_batch()


def test_matches_runs_to_uploads_regardless_of_arrival_order(spark, tmp_path, home):
    uploads = FileStreamSource(spark, tmp_path, "raw_files")
    runs = FileStreamSource(spark, tmp_path, "job_runs")
    alerts = MissedIngestAlerts(spark, home)

    def make_upload(file_id, landed_at=BASE_TIMESTAMP):
        return {
            "file_id": file_id,
            "object_key": f"raw/adverse_events/{file_id}",
            "landed_at": landed_at,
        }

    def make_run(file_id, **delay):
        return {
            "object_key": f"raw/adverse_events/{file_id}",
            "started_at": timestamp_at(**delay),
        }

    uploads.put(make_upload(1), make_upload(2), make_upload(3))
    runs.put(make_run(4), make_run(4, days=-9))
    alerts.follow(uploads.stream, runs.stream)
    assert set(collect_multiset(alerts.read(), "file_id")) == {(1,), (2,), (3,)}

    corrupt_partition(alerts.run_starts.root.path, f"day={timestamp_at(days=-9):%F}")
    uploads.put(make_upload(4), make_upload(5, datetime.now(UTC)))
    runs.put(
        make_run(1, minutes=10),
        make_run(2, minutes=10, microseconds=1),
        make_run(3, microseconds=-1),
    )
    alerts.follow(uploads.stream, runs.stream)
    assert set(collect_multiset(alerts.read(), "file_id")) == {(2,), (3,), (5,)}
    assert set(collect_multiset(alerts.overdue(), "file_id")) == {(2,), (3,)}
