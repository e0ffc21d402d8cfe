"""Tests for registering and refreshing the zones as catalog tables."""

import shutil
from pathlib import Path

import pytest

from tests.support import (
    timestamp_at,
    collect_multiset,
    list_data_files,
    make_df,
    make_record,
    ingest_test_records,
    make_upload_notification,
    uploads,
)
from vigilake.plans.catalog_refresh import refresh_and_compare, count_visible_rows
from vigilake.plans.ingest import route_records
from vigilake.plans.triggered import ingest_notified
from vigilake.schema import PROCESSED_SCHEMA
from vigilake.sources.catalog import PROCESSED_TABLE, QUARANTINE_TABLE, Catalog
from vigilake.sources.zones import Zones


def test_refresh_discovers_new_files_and_partitions(zones, catalog):
    ingest_test_records(zones, make_record(study_id="47"), make_record(severity=None))
    catalog.refresh()
    counts_before = count_visible_rows(catalog)
    ingest_test_records(
        zones,
        make_record(study_id="47"),
        make_record(study_id="0047"),
        make_record(study_id="a=b+c/d%"),
        make_record(study_id=None),
    )

    assert set(collect_multiset(refresh_and_compare(catalog, counts_before))) == {
        (PROCESSED_TABLE, "47", 1, 2),
        (PROCESSED_TABLE, "0047", 0, 1),
        (PROCESSED_TABLE, "a=b+c/d%", 0, 1),
        (QUARANTINE_TABLE, None, 1, 2),
    }


def test_missing_partition_is_logged_and_stays_registered(zones, catalog, caplog):
    ingest_test_records(zones, make_record(study_id="A"), make_record(study_id="B"))
    catalog.refresh()
    shutil.rmtree(Path(zones.processed.root.path, "study_id=B"))
    catalog.refresh()
    assert "'B' has vanished" in caplog.text
    assert set(collect_multiset(catalog.studies())) == {("A",), ("B",)}
    assert catalog.read(PROCESSED_TABLE).count() == 1


@pytest.mark.parametrize(
    "announced", [True, False], ids=["named by the ingest", "found in the files"]
)
def test_new_column_is_null_in_existing_files(spark, zones, catalog, announced):
    ingest_test_records(zones, make_record(study_id="A"), make_record(study_id="B"))
    catalog.refresh()
    existing_files = list_data_files(zones.processed.root.path)
    schema = f"{PROCESSED_SCHEMA.toDDL()}, outcome string, patient_name string"
    route_records(
        make_df(spark, schema, [make_record(study_id="A", outcome="ONGOING")]),
        zones,
        approved_columns=["outcome"],
    )

    catalog.refresh(["outcome"] if announced else [])
    if not announced:
        catalog.merge_new_columns()

    processed_df = catalog.read(PROCESSED_TABLE)
    assert set(collect_multiset(processed_df, "study_id", "outcome")) == {
        ("A", None),
        ("B", None),
        ("A", "ONGOING"),
    }
    assert "patient_name" not in processed_df.columns
    assert existing_files < list_data_files(zones.processed.root.path)


def test_refresh_rejects_tables_registered_to_other_zones(spark, catalog, tmp_path):
    catalog.refresh()
    other_zones = Zones(
        spark, str(tmp_path / "other/processed"), str(tmp_path / "other/quarantine")
    )
    with pytest.raises(ValueError, match="is the table of"):
        Catalog(other_zones, catalog.database).refresh()


def test_failed_ingests_do_not_refresh_the_catalog(spark, catalog):
    events_df = make_df(
        spark,
        "trigger_events",
        [
            make_upload_notification(
                1, "raw/adverse_events/0.csv", timestamp_at(minutes=1)
            )
        ],
    )
    runs_df = ingest_notified(events_df, uploads(spark, "not,a\nknown,header"), catalog)
    assert collect_multiset(runs_df) == {(1, 0, "FAILED", 0, 0): 1}
    assert not catalog.exists()
