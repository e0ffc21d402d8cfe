"""Tests for the jobs that merge, move or rewrite stored data, including crash recovery."""

import csv

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    CSV_HEADER,
    BASE_TIMESTAMP,
    VALID_RECORD,
    timestamp_at,
    collect_multiset,
    to_csv_text,
    list_data_files,
    dies_in,
    make_df,
    read_with_plain_spark,
    make_record,
    ingest_test_records,
    uploads,
)
from vigilake.functions.rules import standard_rules
from vigilake.plans.audit import audit_zones
from vigilake.plans.compaction import CompactionError, compact
from vigilake.plans.ingest import ingest
from vigilake.plans.publishing import SAVED_REPORTS, ReportBook
from vigilake.plans.release import release_corrected, release_repaired
from vigilake.plans.reuploads import ReplaceableZones
from vigilake.plans.revisions import reroute, roll_back
from vigilake.plans.worklists import export_worklists
from vigilake.schema import FIELDS
from vigilake.sources.catalog import PROCESSED_TABLE, QUARANTINE_TABLE
from vigilake.sources.deliveries import from_uploads
from vigilake.sources.folders import Folder
from vigilake.sources.stored import StoredTable


def make_batch_df(spark, *records):
    return make_df(spark, "processed_history", list(records))


def test_interrupted_release_moves_each_record_exactly_once(spark, zones, catalog):
    fixable_record = make_record(severity=None)
    unfixable_record = make_record(severity="", subject_id="x")
    ingest_test_records(zones, unfixable_record)
    unaffected_files = list_data_files(zones.quarantine.root.path)
    ingest_test_records(
        zones, make_record(), fixable_record, fixable_record, unfixable_record
    )
    catalog.refresh()
    correction = {
        "field_name": "severity",
        "new_value": "MILD",
        "corrected_at": BASE_TIMESTAMP,
    }
    corrections_df = make_df(
        spark,
        "quarantine_corrections",
        [
            fixable_record | correction | {"correction_id": 1},
            unfixable_record | correction | {"correction_id": 2},
        ],
    )

    with dies_in(zones.quarantine, "swap"):
        release_corrected(zones, corrections_df)
    assert release_corrected(zones, corrections_df).count() == 2
    assert release_corrected(zones, corrections_df).count() == 0

    catalog.refresh()
    assert collect_multiset(
        catalog.read(QUARANTINE_TABLE), "subject_id", "severity"
    ) == {("x", ""): 2}
    assert read_with_plain_spark(spark, zones.quarantine.root.path, "subject_id") == {
        ("x",): 2
    }
    assert unaffected_files < list_data_files(zones.quarantine.root.path)
    processed_df = catalog.read(PROCESSED_TABLE).withColumn(
        "newly_stamped", col("ingestion_timestamp") > lit(BASE_TIMESTAMP)
    )
    assert collect_multiset(processed_df, "severity", "newly_stamped") == {
        ("MILD", False): 1,
        ("MILD", True): 2,
    }


def test_approved_column_is_preserved_through_quarantine_and_release(
    spark, zones, catalog
):
    lines = [
        ",".join(make_record(severity=severity)[name] for name in FIELDS)
        for severity in ("mild", "grade 5")
    ]
    csv_text = f"{CSV_HEADER},outcome\n{lines[0]},FATAL\n{lines[1]},ONGOING"
    ingest(from_uploads(uploads(spark, csv_text)), zones, approved_columns=["outcome"])
    assert [release_repaired(zones).count() for _ in range(2)] == [1, 0]
    catalog.refresh(["outcome"])
    assert collect_multiset(catalog.read(PROCESSED_TABLE), "severity", "outcome") == {
        ("MILD", "FATAL"): 1
    }
    assert collect_multiset(catalog.read(QUARANTINE_TABLE), "severity", "outcome") == {
        ("grade 5", "ONGOING"): 1
    }


def test_rollback_removes_target_delivery_and_keeps_its_duplicate(spark, zones):
    csv_text = to_csv_text(VALID_RECORD, VALID_RECORD, make_record(severity="x"))
    ingest_test_records(zones, make_record())
    unaffected_files = list_data_files(zones.processed.root.path)
    ingest(from_uploads(uploads(spark, csv_text, csv_text)), zones, traceable=True)
    file_ids_df = make_df(spark, "file_id bigint", [{"file_id": 1}, {"file_id": 99}])

    with dies_in(zones.processed, "swap"):
        roll_back(zones, file_ids_df)
    assert set(collect_multiset(roll_back(zones, file_ids_df))) == {
        (1, "processed", 2),
        (1, "quarantine", 1),
    }
    assert roll_back(zones, file_ids_df).count() == 0
    assert read_with_plain_spark(spark, zones.processed.root.path, "file_id") == {
        (None,): 1,
        (0,): 2,
    }
    assert read_with_plain_spark(spark, zones.quarantine.root.path, "file_id") == {
        (0,): 1
    }
    assert unaffected_files < list_data_files(zones.processed.root.path)


def test_reroute_moves_rows_between_zones_and_updates_validation_errors(spark, zones):
    fatal_record = make_record(severity="FATAL")
    missing_study_error = "Missing required field: study_id"
    ingest_test_records(
        zones,
        make_record(),
        make_record(severity="SEVERE"),
        fatal_record,
        fatal_record,
        fatal_record | {"study_id": ""},
    )
    rules = standard_rules(("SEVERE", "FATAL"))
    severity_error = "Invalid severity value: 'FATAL'"
    with dies_in(zones.quarantine, "swap"):
        reroute(zones, rules)
    assert collect_multiset(
        reroute(zones, rules), "old_zone", "old_error", "new_zone", "new_error"
    ) == {
        ("processed", None, "quarantine", "Invalid severity value: 'MILD'"): 1,
        ("quarantine", severity_error, "processed", None): 2,
        (
            "quarantine",
            f"{missing_study_error}, {severity_error}",
            "quarantine",
            missing_study_error,
        ): 1,
    }
    assert read_with_plain_spark(spark, zones.processed.root.path, "severity") == {
        ("SEVERE",): 1,
        ("FATAL",): 2,
    }
    assert read_with_plain_spark(
        spark, zones.quarantine.root.path, "ingestion_timestamp"
    ) == {(BASE_TIMESTAMP,): 2}

    files_before = zones.processed.files() + zones.quarantine.files()
    assert reroute(zones, rules).count() == 0
    assert zones.processed.files() + zones.quarantine.files() == files_before


def test_audit_reports_only_lost_and_surplus_records(spark, zones):
    csv_texts = [
        to_csv_text(VALID_RECORD, make_record(severity=None)),
        "not,a\nknown,header",
    ]
    ingest(from_uploads(uploads(spark, *csv_texts)), zones)
    assert (
        audit_zones(from_uploads(uploads(spark, *csv_texts)), zones).differences.count()
        == 0
    )

    ingest_test_records(zones, make_record(severity="SEVERE"))
    audit = audit_zones(
        from_uploads(
            uploads(spark, *csv_texts, to_csv_text(make_record(severity=None)))
        ),
        zones,
    )
    assert set(
        collect_multiset(audit.differences.drop(*set(FIELDS) - {"severity"}))
    ) == {
        ("quarantine", None, 2, 1, "lost", 0),
        ("processed", "SEVERE", 0, 1, "surplus", None),
    }
    assert collect_multiset(audit.uncompared_files, "file_id") == {(1,): 1}


def test_worklists_preserve_values_and_exclude_corrected_records(spark, tmp_path):
    values = [None, "", "NULL", " a ", '"', '""', '"a","b"', 'a\\"', "\\"]
    values += ["a\nb", "a\r\nb", "a\r", "\n", "#", "\ufeffé", "\t"]
    rows = [
        dict.fromkeys(FIELDS, value) | {"study_id": study}
        for value in values
        for study in ("S1", "s1", " ", None)
    ]
    quarantine_df = make_df(
        spark, "quarantine_history", [make_record(**row) for row in rows]
    )
    output_dir = str(tmp_path / "lists")
    exported_df = export_worklists(
        quarantine_df, make_df(spark, "quarantine_corrections", []), output_dir
    )
    assert collect_multiset(exported_df, *FIELDS) == collect_multiset(
        quarantine_df, *FIELDS
    )

    corrections_df = make_df(
        spark,
        "quarantine_corrections",
        [row for row in rows if row["study_id"] != "s1"],
    )
    assert collect_multiset(
        export_worklists(quarantine_df, corrections_df, output_dir), "study_id"
    ) == {("s1",): len(values)}
    (worklist_path,) = (tmp_path / "lists").rglob("*.csv")
    with worklist_path.open(newline="", encoding="utf-8") as file:
        assert sorted(row["severity"] for row in csv.DictReader(file)) == sorted(
            value or "" for value in values
        )


class TestCompaction:
    @pytest.fixture(autouse=True)
    def three_appends(self, spark, zones):
        batch_df = make_batch_df(
            spark, *[make_record()] * 10, make_record(study_id="it's/0047")
        )
        zones.processed.append(batch_df, "first")
        zones.processed.append(batch_df, "second")
        zones.processed.append(batch_df.withColumn("outcome", lit("ONGOING")), "third")

    def test_merges_files_and_preserves_rows_and_columns(self, zones, catalog):
        catalog.refresh(["outcome"])
        rows_before = collect_multiset(catalog.read(PROCESSED_TABLE))
        assert set(collect_multiset(compact(zones))) == {
            ("S1", 30, 30, 3, 1),
            ("it's/0047", 3, 3, 3, 1),
        }
        catalog.refresh()
        assert collect_multiset(catalog.read(PROCESSED_TABLE)) == rows_before
        assert len(catalog.read(PROCESSED_TABLE).inputFiles()) == 2

    def test_output_is_readable_by_plain_spark_and_compacted_partitions_are_skipped(
        self, spark, zones
    ):
        compact(zones)
        (unaffected_file,) = (
            name for name in zones.processed.files() if "0047" in name
        )
        ingest_test_records(zones, make_record())
        assert read_with_plain_spark(spark, zones.processed.root.path, "study_id") == {
            ("S1",): 31,
            ("it's/0047",): 3,
        }
        assert set(collect_multiset(compact(zones))) == {
            ("S1", 31, 31, 2, 1),
            ("it's/0047", 3, 3, 1, 1),
        }
        assert unaffected_file in zones.processed.files()

    def test_full_files_are_not_rewritten(self, zones):
        full_files = {name for name in zones.processed.files() if "S1" in name}
        ingest_test_records(zones, make_record())
        ingest_test_records(zones, make_record())
        assert ("S1", 32, 32, 5, 4) in collect_multiset(
            compact(zones, rows_per_file=10)
        )
        assert full_files < set(zones.processed.files())

    def test_large_partition_is_compacted_into_multiple_files(
        self, zones, like_a_cluster
    ):
        assert ("S1", 30, 30, 3, 2) in collect_multiset(
            compact(zones, rows_per_file=15)
        )

    def test_crash_causes_no_data_loss(self, zones):
        rows_before = collect_multiset(zones.processed.read())
        with dies_in(Folder, "move_files", on_call=3):
            compact(zones)
        assert collect_multiset(zones.processed.read()) == rows_before

    def test_preserves_concurrently_appended_rows(self, zones, monkeypatch):
        original_swap = StoredTable.swap

        def append_then_swap(*args, **kwargs):
            ingest_test_records(zones, make_record())
            return original_swap(*args, **kwargs)

        monkeypatch.setattr(StoredTable, "swap", append_then_swap)
        compact(zones)
        assert zones.processed.read().count() == 34

    def test_keeps_original_files_on_row_count_mismatch(self, zones, monkeypatch):
        original_swap = StoredTable.swap
        files_before = zones.processed.files()

        def swap_with_missing_row(zone, old_files, df, *args, **kwargs):
            return original_swap(zone, old_files, df.limit(32), *args, **kwargs)

        monkeypatch.setattr(StoredTable, "swap", swap_with_missing_row)
        with pytest.raises(CompactionError):
            compact(zones)
        assert zones.processed.files() == files_before


def test_reupload_replaces_only_records_with_same_object_key(spark, tmp_path):
    def make_deliveries(*files):
        rows = [
            {
                "file_id": day,
                "object_key": key,
                "landed_at": timestamp_at(days=day),
                "content": to_csv_text(*records),
            }
            for day, key, records in files
        ]
        return from_uploads(make_df(spark, "raw_files", rows), prefix="")

    zones = ReplaceableZones(
        spark, str(tmp_path / "processed"), str(tmp_path / "quarantine")
    )
    zones.ingest(
        make_deliveries(
            (
                2,
                "a",
                [VALID_RECORD, make_record(study_id="S2"), make_record(severity="x")],
            ),
            (3, "b", [VALID_RECORD]),
        ),
        "first",
    )
    second_batch = make_deliveries(
        (4, "a", [VALID_RECORD, VALID_RECORD]),
        (1, "b", [make_record(study_id="outdated")]),
        (5, "b", []),
    )
    with dies_in(StoredTable, "swap"):
        zones.ingest(second_batch, "second")
    zones.ingest(second_batch, "second")

    assert collect_multiset(zones.processed.read(), "file_id", "study_id") == {
        (4, "S1"): 2,
        (3, "S1"): 1,
    }
    assert zones.quarantine.read().count() == 0
    assert set(collect_multiset(zones.report())) == {
        ("a", 4, 2, 2, 0, 1, 2),
        ("b", 3, 2, 1, 0, 1, 1),
    }

    unaffected_files = set(zones.processed.files())
    zones.ingest(
        make_deliveries(
            (6, "c", [VALID_RECORD]), (0, "a", [make_record(study_id="oldest")])
        ),
        "third",
    )
    zones.ingest(
        make_deliveries((7, "c", [VALID_RECORD]), (6, "c", [VALID_RECORD])), "fourth"
    )
    assert set(collect_multiset(zones.report())) == {
        ("a", 4, 3, 2, 0, 1, 2),
        ("b", 3, 2, 1, 0, 1, 1),
        ("c", 7, 2, 1, 0, 0, 0),
    }
    assert unaffected_files < set(zones.processed.files())


def test_republishing_overwrites_reports_and_preserves_values(spark, zones, tmp_path):
    ingest_test_records(zones, make_record(severity='a,"b"\nc'))
    ReportBook.of_zones(zones).publish(str(tmp_path / "results"))
    ingest_test_records(
        zones, make_record(severity="SEVERE", adverse_event=' x,"y"\r\n')
    )
    reports = ReportBook.of_zones(zones)
    results = reports.publish(str(tmp_path / "results"))

    reports.register_views()
    assert (
        set(results)
        == set(SAVED_REPORTS)
        == {path.name for path in (tmp_path / "results").iterdir()}
    )
    for name in results:
        published_df = reports.stored(name, str(tmp_path / "results")).read()
        assert (
            collect_multiset(published_df)
            == collect_multiset(spark.sql(f"SELECT * FROM {name}"))
            != {}
        )
        assert read_with_plain_spark(
            spark, str(tmp_path / "results" / name)
        ) == collect_multiset(published_df)
