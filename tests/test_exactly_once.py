"""Tests for exactly-once processing of file versions and notifications across crashes, redeliveries and overwrites."""

import json
import os

import pytest

from tests.support import (
    BASE_TIMESTAMP,
    VALID_RECORD,
    timestamp_at,
    collect_multiset,
    to_csv_text,
    dies_in,
    make_df,
    make_record,
    make_upload_notification,
    uploads,
    write_files,
)
from vigilake.operators.triggers import JOB_STATE_EVENT_TYPE, dispatch
from vigilake.plans import sweep as sweep_module
from vigilake.plans.ingest import RunCounts
from vigilake.plans.sweep import FolderSweep
from vigilake.plans.triggered import (
    get_event_ledger,
    handle_notifications,
    ingest_notified,
)
from vigilake.sources.catalog import PROCESSED_TABLE, Catalog

MIXED_VALIDITY_CSV = to_csv_text(VALID_RECORD, make_record(severity="x"))
ENTRY_COLUMNS = (
    "object_key",
    "version_no",
    "status",
    "valid_records",
    "invalid_records",
)


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw"


@pytest.fixture
def sweep(zones, catalog, raw, tmp_path) -> FolderSweep:
    return FolderSweep(str(raw), zones, str(tmp_path / "ledger"), catalog)


def test_sweep_ingests_each_version_once_regardless_of_name_mtime_or_content(
    zones, catalog, raw, sweep, monkeypatch
):
    write_files(
        raw,
        {"a.csv": MIXED_VALIDITY_CSV, "_site/.b": "", "kept.csv": MIXED_VALIDITY_CSV},
    )
    assert sweep.run() == [RunCounts(valid=2, invalid=2)]

    monkeypatch.delattr(Catalog, "refresh")
    write_files(
        raw,
        {
            "a.csv": MIXED_VALIDITY_CSV,
            "_site/.b": to_csv_text(make_record(study_id="${env:HOME} 'x'")),
            "old.csv": "a\nb",
        },
    )
    os.utime(raw / "old.csv", (0, 0))
    assert [sweep.run(), sweep.run()] == [
        [RunCounts(valid=2, invalid=1, bad_headers=1)],
        [],
    ]
    assert set(collect_multiset(sweep.ledger.settled(), *ENTRY_COLUMNS)) == {
        ("a.csv", 1, "usable", 1, 1),
        ("a.csv", 2, "usable", 1, 1),
        ("_site/.b", 1, "empty", 0, 0),
        ("_site/.b", 2, "usable", 1, 0),
        ("kept.csv", 1, "usable", 1, 1),
        ("old.csv", 1, "bad_header", 0, 0),
    }
    assert collect_multiset(catalog.read(PROCESSED_TABLE), "study_id") == {
        ("S1",): 3,
        ("${env:HOME} 'x'",): 1,
    }
    assert collect_multiset(zones.rejected_files.read(), "object_key") == {
        ("old.csv",): 1
    }


def test_sweep_recovers_from_crash_after_source_file_is_overwritten(zones, raw, sweep):
    write_files(raw, {"a.csv": MIXED_VALIDITY_CSV})
    with dies_in(zones.processed, "append"):
        sweep.run()
    write_files(raw, {"a.csv": to_csv_text(make_record(adverse_event="Cough"))})
    sweep.run()
    expected = {
        ("processed", "Rash"): 1,
        ("quarantine", "Rash"): 1,
        ("processed", "Cough"): 1,
    }
    assert collect_multiset(zones.read(), "zone", "adverse_event") == expected
    assert set(collect_multiset(sweep.ledger.settled(), *ENTRY_COLUMNS)) == {
        ("a.csv", 1, "usable", 1, 1),
        ("a.csv", 2, "usable", 1, 0),
    }


def test_ingests_new_version_of_file_overwritten_during_read(
    zones, raw, sweep, monkeypatch
):
    write_files(raw, {"a.csv": MIXED_VALIDITY_CSV})
    original_from_paths = sweep_module.from_paths
    overwrites = [{"a.csv": to_csv_text(make_record(adverse_event="Cough"))}]

    def from_paths_then_overwrite(*args):
        deliveries = original_from_paths(*args)
        write_files(raw, overwrites.pop() if overwrites else {})
        return deliveries

    monkeypatch.setattr(sweep_module, "from_paths", from_paths_then_overwrite)
    sweep.run()
    assert collect_multiset(zones.read(), "adverse_event") == {("Cough",): 1}


def test_batches_are_bounded_by_bytes(zones, raw, tmp_path):
    write_files(raw, {f"{i}.csv": to_csv_text(VALID_RECORD) for i in range(40)})
    FolderSweep(
        str(raw),
        zones,
        str(tmp_path / "ledger"),
        bytes_per_batch=25 * len(to_csv_text(VALID_RECORD)),
    ).run()
    batch_counts = collect_multiset(zones.read(), "ingestion_timestamp")
    assert (len(batch_counts), batch_counts.total()) == (2, 40)


def test_dispatch_requires_valid_json_object_and_ignores_extra_fields(spark):
    payload = make_upload_notification(0, "raw/adverse_events/a", BASE_TIMESTAMP)[
        "payload"
    ]
    duplicate_key_payload = payload.replace("{", '{"x": 1, "x": [2], "seal": {}, ')
    valid_payloads = [
        payload,
        f" {payload}\n",
        duplicate_key_payload,
        payload.replace('"bucket"', '"state": [], "bucket"'),
    ]
    invalid_payloads = [
        f"{payload}] junk",
        f"{payload}]",
        f'{payload},{{"seal":""}}]',
        f"{payload} x",
        f"[{payload}]",
        "7",
        None,
    ]
    invalid_payloads.append(payload.replace('"', "'"))
    events_df = make_df(
        spark,
        "trigger_events",
        [
            {"event_id": i, "payload": p}
            for i, p in enumerate(valid_payloads + invalid_payloads)
        ],
    )
    actions = dict(collect_multiset(dispatch(events_df), "event_id", "action").keys())
    assert [actions[event_id] for event_id in sorted(actions)] == [
        "start_ingest"
    ] * len(valid_payloads) + ["ignore"] * len(invalid_payloads)


def test_notifications_ingest_referenced_objects_and_job_success_refreshes_catalog(
    spark, zones, catalog, tmp_path
):
    write_files(
        tmp_path / "storage",
        {
            "ae-raw-zone/raw/adverse_events/a b.csv": MIXED_VALIDITY_CSV,
            "secret.csv": MIXED_VALIDITY_CSV,
        },
    )
    file_names = [
        "a b.csv",
        "a b.csv",
        "gone.csv",
        "../../../secret.csv",
        "x" * 300,
        "a b.csv/inside",
        "",
    ]
    notifications = [
        make_upload_notification(event_id, f"raw/adverse_events/{name}", BASE_TIMESTAMP)
        for event_id, name in enumerate(file_names)
    ]
    detail = {"jobName": "ae-ingest", "state": "SUCCEEDED"}
    success_payload = json.dumps(
        dict(zip(("source", "detail-type"), JOB_STATE_EVENT_TYPE), detail=detail)
    )

    def handle_events(*events):
        handle_notifications(
            make_df(spark, "trigger_events", list(events)),
            str(tmp_path / "storage"),
            catalog,
        )

    with dies_in(zones.processed, "append", after_it=True):
        handle_events(*notifications)
    assert not catalog.exists()
    handle_events(
        notifications[0],
        {"event_id": 8, "event_time": BASE_TIMESTAMP, "payload": success_payload},
        {"event_id": 9, "event_time": BASE_TIMESTAMP},
    )

    assert catalog.read(PROCESSED_TABLE).count() == 2
    assert collect_multiset(
        get_event_ledger(zones).settled(),
        "action",
        "status",
        "valid_records",
        "listed_studies",
    ) == {
        ("start_ingest", "usable", 1, None): 2,
        ("start_ingest", "missing", 0, None): 5,
        ("refresh_catalog", None, 0, 1): 1,
        ("ignore", None, 0, None): 1,
    }
    assert zones.rejected_files.read().count() == 5


def test_ingest_is_idempotent_for_redelivered_event(spark, zones, catalog):
    events_df = make_df(
        spark,
        "trigger_events",
        [
            make_upload_notification(
                1, "raw/adverse_events/0.csv", timestamp_at(minutes=1)
            )
        ],
    )
    for _ in range(2):
        assert collect_multiset(
            ingest_notified(events_df, uploads(spark, MIXED_VALIDITY_CSV), catalog)
        ) == {(1, 0, "SUCCEEDED", 1, 1): 1}
    assert zones.read().count() == 2
