"""Tests for the Feistel permutation, shard balance and shard output files."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.llm.support import (
    make_edge_case_rows,
    make_corpus_df,
    uses_python_workers,
    read_parquet_rows,
    write_tables,
)
from tests.support import collect_multiset, collect_dicts
from vigilake.llm import queries
from vigilake.llm.sharding import assign_shards, feistel_permute, write_shards


def expected_shard_slots(num_rows: int, num_shards: int) -> Counter:
    return Counter(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@pytest.mark.parametrize("count", [1, 2, 3, 5, 10, 16, 17, 4097])
def test_cycle_walking_produces_a_permutation(spark, count):
    permuted_rows = (
        spark.range(count)
        .select(*(feistel_permute(spark, col("id"), count, seed) for seed in range(2)))
        .collect()
    )
    assert all(sorted(column) == list(range(count)) for column in zip(*permuted_rows))


def test_permutation_decorrelates_adjacent_ids_without_overflow(spark):
    count = 10**11 + 3
    permuted_ids = np.array(
        spark.range(count - 5000, count)
        .select(feistel_permute(spark, col("id"), count, 7))
        .collect()
    )[:, 0]
    assert (
        len(set(permuted_ids)) == 5000
        and 0 <= permuted_ids.min()
        and permuted_ids.max() < count
    )
    assert abs(np.corrcoef(permuted_ids[:-1], permuted_ids[1:])[0, 1]) < 0.05
    assert np.histogram(permuted_ids, 10, (0, count))[0].min() > 400


def test_shard_assignment_depends_on_seed_not_partitioning(spark, configure):
    docs_df = make_corpus_df(spark, [str(i) for i in range(503)])
    baseline = collect_multiset(assign_shards(docs_df, 7), "doc_id", "shard", "slot")
    assert Counter(assignment[1:] for assignment in baseline) == expected_shard_slots(
        503, 7
    )

    configure({"spark.sql.shuffle.partitions": "37"})
    assert (
        collect_multiset(
            assign_shards(docs_df.orderBy(desc("text")).repartition(5), 7),
            "doc_id",
            "shard",
            "slot",
        )
        == baseline
    )
    assert (
        len(
            collect_multiset(
                assign_shards(docs_df, 7, seed=1), "doc_id", "shard", "slot"
            )
            & baseline
        )
        < 10
    )


@pytest.mark.parametrize(
    "hot_id, hot_text", [("NULL", "string(id)"), ("7", "'the same'")]
)
def test_skewed_key_is_spread_across_partitions(
    spark, like_a_cluster, configure, hot_id, hot_text
):
    docs_df = spark.range(9000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        f"if(id % 3 = 0, {hot_text}, string(id)) AS text",
    )
    sharded_df = assign_shards(docs_df, 7)
    assert (
        max(
            collect_multiset(
                sharded_df.withColumn("task", spark_partition_id()).filter("slot >= 0"),
                "task",
            ).values()
        )
        < 2000
    )
    assignments = collect_multiset(sharded_df, "doc_id", "text", "shard", "slot")
    assert Counter(row[2:] for row in assignments.elements()) == expected_shard_slots(
        9000, 7
    )
    assert Counter(row[:2] for row in assignments.elements()) == collect_multiset(
        docs_df, "doc_id", "text"
    )

    configure({"spark.sql.shuffle.partitions": "1"})
    assert (
        collect_multiset(assign_shards(docs_df, 7), "doc_id", "text", "shard", "slot")
        == assignments
    )


def test_shard_files_contain_all_texts_in_slot_order(spark, like_a_cluster, tmp_path):
    sharded_df = assign_shards(
        make_corpus_df(spark, [f"text {i}" for i in range(200)]), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        written_texts = [
            text
            for file in files
            for text in pq.ParquetFile(file).read()["text"].to_pylist()
        ]
        assert written_texts == [
            row["text"]
            for row in collect_dicts(
                sharded_df.filter(col("shard") == shard).orderBy("slot")
            )
        ]


def test_query_returns_metadata_for_each_document(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, [{"doc_id": 1, "text": "é"}, *({"doc_id": n} for n in range(2, 90))]
    )
    result_df = queries.shuffled_shards(spark, data_dir)
    metadata = collect_multiset(
        result_df.filter("doc_id < 3"),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert metadata == {
        (1, 18, 235179326, "rows", None): 1,
        (2, 16, 0, "rows", None): 1,
    }
    assert collect_multiset(result_df, "shard", "slot") == expected_shard_slots(
        len(read_parquet_rows(data_dir)), 40
    )
    assert not uses_python_workers(result_df)


def test_handles_edge_case_rows_and_empty_input(awkward, no_documents):
    sharded_df = assign_shards(awkward.withColumn("slot", lit("stale")), 4)
    assert collect_multiset(sharded_df, "shard", "slot") == expected_shard_slots(
        len(make_edge_case_rows()), 4
    )
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        awkward
    )
    assert assign_shards(no_documents, 4).count() == 0
