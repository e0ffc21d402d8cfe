"""Tests that task input stays bounded on large tables, since a shuffle task buffers every record it reads."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sha2,
    udf,
)

from tests.support import BASE_TIMESTAMP, VALID_RECORD, collect_multiset, get_final_plan
from vigilake.operators.duplicates import find_new_records
from vigilake.plans.compaction import compact
from vigilake.session import partitioned_write_settings, tuned
from vigilake.sources.stored import StoredTable

ROWS, FILES = 240_000, 12


@pytest.fixture(autouse=True)
def like_a_table_too_large_for_the_cores(configure):
    configure({"spark.sql.files.minPartitionNum": "1"})


def records(spark, start: int = 0) -> DataFrame:
    """Generate about 30 MB of records for one study, with synthetic event text that does not compress."""
    constant_columns = {name: lit(value) for name, value in VALID_RECORD.items()}
    overrides = {
        "adverse_event": sha2(col("id").cast("string"), 512),
        "ingestion_timestamp": lit(BASE_TIMESTAMP),
    }
    return (
        spark.range(start, start + ROWS, numPartitions=FILES)
        .withColumns(constant_columns | overrides)
        .drop("id")
    )


def with_task_row_limit(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing any task that reads more than a third of `ROWS`."""
    partition_row_index = monotonically_increasing_id() % 2**33
    return df.filter(
        assert_true(
            partition_row_index < ROWS // 3, "one task has read too much"
        ).isNull()
    )


def collect_grouping_task_ids() -> Column:
    """Return an aggregate that collects the IDs of the tasks that partially aggregated each group."""
    task_id_udf = udf(lambda _: TaskContext.get().partitionId(), "int")
    return collect_set(task_id_udf("ingestion_timestamp")).alias("tasks")


def test_compaction_reads_large_study_in_small_tasks(spark, zones, monkeypatch):
    records(spark).write.partitionBy("study_id").parquet(zones.processed.root.path)
    read_files = StoredTable.read_files
    monkeypatch.setattr(
        StoredTable,
        "read_files",
        lambda zone, files: with_task_row_limit(read_files(zone, files)),
    )
    assert collect_multiset(compact(zones)) == {("S1", ROWS, ROWS, FILES, 1): 1}


def test_single_partition_input_is_aggregated_across_tasks(spark):
    new_df = find_new_records(
        records(spark).coalesce(1),
        records(spark, start=ROWS // 10).coalesce(1),
        collect_grouping_task_ids(),
    )
    records_by_task = collect_multiset(new_df.select(explode("tasks")))
    assert records_by_task.total() == ROWS // 10
    assert max(records_by_task.values()) < records_by_task.total() / 3


def test_duplicates_of_one_record_are_aggregated_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    duplicates_df = records(spark).withColumn(
        "adverse_event", lit(VALID_RECORD["adverse_event"])
    )
    (new_record,) = find_new_records(
        duplicates_df,
        records(spark),
        count("*").alias("copies"),
        collect_grouping_task_ids(),
    ).collect()
    assert new_record.copies == ROWS
    assert len(new_record.tasks) == FILES


def test_partitioned_write_stays_within_shuffle_bypass_merge_threshold(spark, zones):
    with tuned(spark, partitioned_write_settings(spark)):
        plan = get_final_plan(
            zones.processed.balanced(spark.range(10).toDF("study_id"))
        )
    num_partitions = int(re.search(r"hashpartitioning\(study_id#\w+, (\d+)\)", plan)[1])
    assert num_partitions <= int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
