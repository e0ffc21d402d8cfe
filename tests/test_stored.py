"""Tests for idempotent writes and crash recovery in StoredTable."""

import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    collect_multiset,
    list_data_files,
    dies_in,
    read_with_plain_spark,
)
from vigilake.sources.folders import Folder
from vigilake.sources.stored import StoredTable

SCHEMA = "value bigint, study_id string"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, partition_by=["study_id"]
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_partition_values_round_trip_unchanged(table, rows):
    study_ids = [
        "0047",
        "47",
        "1e3",
        "NULL",
        "null",
        "EXT/3 b",
        "ARM=2:50%",
        "a+b",
        "x ",
        "*",
        "[x]",
        "_x",
        "..",
        "a\nb",
    ]
    study_ids += ["{x,y}", "é%20", "back\\slash", "?#"]
    table.append(rows(*enumerate(study_ids)), "first")
    assert collect_multiset(table.read()) == dict.fromkeys(enumerate(study_ids), 1)

    table.append(rows(*((-1, study_id) for study_id in study_ids)), "second")
    table.consolidate()
    table.remove(table.read(placed=True).filter("value < 0"), "third")
    assert collect_multiset(table.read()) == dict.fromkeys(enumerate(study_ids), 1)
    assert len(table.files()) == len(study_ids)


def test_append_splits_only_large_partitions_into_multiple_files(
    spark, table, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"})
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id AS value", "if(id % 99 = 0, 'A', 'B') AS study_id"
    )
    table.append(skewed_df, "first")
    file_counts = Counter(path.parent.name for path in list_data_files(table.root.path))
    assert file_counts["study_id=A"] == 1 and file_counts["study_id=B"] >= 4


def test_append_is_idempotent_per_run_id(table, rows):
    batch_df = rows((1, "A"), (1, "A"))
    assert [
        table.append(batch_df, run_id) for run_id in ("run-1", "run-1", "run-10")
    ] == [2, 2, 2]
    assert collect_multiset(table.read()) == {(1, "A"): 4}
    assert collect_multiset(table.read_appended("run-1")) == {(1, "A"): 2}


def test_append_retry_after_commit_failure_adds_only_missing_rows(table, rows):
    table.append(rows((1, "A")), "earlier")
    with dies_in(Folder, "mark", on_call=2):
        table.append(rows((1, "A"), (None, "B")), "run")
    assert table.append(rows((1, "A"), (1, "A"), (None, "B"), (3, "C")), "run") == 4
    assert collect_multiset(table.read()) == {(1, "A"): 3, (None, "B"): 1, (3, "C"): 1}


def test_append_with_failed_tasks_leaves_no_visible_rows(table, rows):
    batch_df = rows((1, "A"), (0, "B"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(batch_df.withColumn("value", expr("1 div value")), "run")
    assert table.read().count() == 0
    assert table.append(batch_df, "run") == 2


def test_append_ignores_orphaned_task_output(table, rows):
    orphaned_dir = Path(
        table.root.path, "_temporary/0/task_202401010000_0001_m_000000/study_id=A"
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(pa.table({"value": [9]}), orphaned_dir / "part-0.parquet")
    table.append(rows((1, "A")), "run")
    assert collect_multiset(table.read()) == {(1, "A"): 1}


def test_replace_is_visible_to_all_readers_and_retains_old_files(spark, table, rows):
    table.append(rows((1, "A")), "first")
    (old_file_bytes,) = (path.read_bytes() for path in list_data_files(table.root.path))
    table.replace(table.read().withColumn("value", col("value") + 1), "second")
    table.replace(rows((7, "A")), "second")
    table.append(rows((3, "B")), "third")
    assert (
        collect_multiset(table.read())
        == read_with_plain_spark(spark, table.root.path)
        == {(2, "A"): 1, (3, "B"): 1}
    )
    assert set(Path(table.root.path).rglob("*.parquet")) == list_data_files(
        table.root.path
    )
    assert [
        path.read_bytes() for path in Path(table.retired.path).rglob("*.retired")
    ] == [old_file_bytes]


def test_remove_rewrites_only_affected_files_and_preserves_extra_columns(
    spark, table, rows
):
    table.append(rows((1, "A"), (1, "B")), "first")
    unaffected_files = list_data_files(table.root.path)
    table.append(rows((2, "A"), (3, "A")).withColumn("note", lit("kept")), "second")
    table.remove(table.read(placed=True).filter("value = 2"), "third")
    assert unaffected_files < list_data_files(table.root.path)
    assert set(read_with_plain_spark(spark, table.root.path, "value", "note")) == {
        (1, None),
        (3, "kept"),
    }


@pytest.mark.parametrize("moves_made", range(4))
def test_interrupted_swap_completes_or_rolls_back_without_data_loss(
    spark, table, rows, moves_made
):
    table.append(rows((1, "A"), (2, "A")), "first")
    with dies_in(Folder, "move_files", on_call=moves_made + 1):
        table.remove(table.read(placed=True).filter("value = 2"), "second")
    assert (1, "A") in read_with_plain_spark(spark, table.root.path)
    expected = {(1, "A"): 1} if moves_made else {(1, "A"): 1, (2, "A"): 1}
    assert (
        collect_multiset(table.read())
        == read_with_plain_spark(spark, table.root.path)
        == expected
    )


def test_concurrent_reads_do_not_interfere_with_writes(table, rows):
    done = Event()

    def poll_table():
        while not done.is_set():
            table.swapped_by("other")

    with ThreadPoolExecutor() as pool:
        reader = pool.submit(poll_table)
        try:
            for value in range(6):
                table.replace(rows((value, "A"), (value, "B")), f"run-{value}")
        finally:
            done.set()
        reader.result()
    assert collect_multiset(table.read()) == {(5, "A"): 1, (5, "B"): 1}


def test_interrupted_append_retried_after_compaction_adds_no_duplicates(table, rows):
    with dies_in(Folder, "mark", on_call=2):
        table.append(rows((1, "A")), "run")
    table.consolidate()
    table.append(rows((1, "A"), (2, "B")), "run")
    assert collect_multiset(table.read()) == {(1, "A"): 1, (2, "B"): 1}


def test_compaction_preserves_rows_and_committed_run_ids(table, rows):
    for run_id in ("first", "second"):
        table.append(rows((1, "A")), run_id)
    table.consolidate()
    table.append(rows((1, "A")), "second")
    assert collect_multiset(table.read()) == {(1, "A"): 2}
    assert len(table.read().inputFiles()) == 1


def test_deleting_retired_files_preserves_current_rows(table, rows):
    table.append(rows((1, "A")), "first")
    table.replace(rows((2, "A")), "second")
    table.replace(rows((3, "A")), "third")
    shutil.rmtree(table.retired.path)
    assert collect_multiset(table.read()) == {(3, "A"): 1}
    assert len(list(Path(table.root.path).rglob("*.parquet"))) == 1


def test_replace_commits_only_when_accepted_and_journaled(table, rows):
    table.replace(rows((1, "A")), "first")
    assert not table.replace(rows((2, "A")), "second", accept=lambda written: False)
    with dies_in(Folder, "write_text"):
        table.replace(rows((3, "A")), "second")
    assert collect_multiset(table.read()) == {(1, "A"): 1}


def test_replace_detects_concurrent_writer(table, rows):
    with pytest.raises(RuntimeError, match="Another job"):
        table.replace(
            rows((1, "A")),
            "slow",
            accept=lambda written: table.replace(rows((2, "A")), "quick"),
        )
    assert collect_multiset(table.read()) == {(2, "A"): 1}


def test_append_rejects_path_traversal_in_run_id(table, rows):
    with pytest.raises(ValueError):
        table.append(rows((1, "A")), "../elsewhere")


def test_reads_only_partitions_present_in_batch(table, rows):
    table.append(rows((1, "A"), (2, "0047"), (5, "{x} *")), "first")
    pruned_df = table.read_partitions_of(rows((0, "{x} *"), (0, "47"), (0, None)))
    assert collect_multiset(pruned_df) == {(5, "{x} *"): 1}
    assert len(pruned_df.inputFiles()) == 1
