"""Tests that joins, windows and clustering stay correct and evenly partitioned under key skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    nullif,
    sort_array,
    spark_partition_id,
)

from tests.support import collect_multiset, collect_dicts, get_final_plan, make_df
from vigilake.operators.components import connected_components
from vigilake.operators.sieve import KeyPrefilter
from vigilake.operators.skew import (
    Series,
    partial_max,
    lookup,
    repeat_rows,
    partial_min,
    total,
)


def max_partition_fraction(df) -> float:
    partition_sizes = collect_multiset(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        (
            "left",
            [
                ("x", None, 1),
                ("x", None, 1),
                (None, "x", None),
                (None, None, None),
                ("x", "", None),
            ],
        ),
        ("inner", [("x", None, 1), ("x", None, 1), (None, None, None)]),
        ("left_semi", [("x", None), ("x", None), (None, None)]),
        ("left_anti", [(None, "x"), ("x", "")]),
    ],
)
def test_lookup_is_null_safe_and_handles_hash_collisions(spark, how, expected):
    df = spark.createDataFrame(
        [("x", None), ("x", None), (None, "x"), (None, None), ("x", "")],
        "a string, b string",
    )
    lookup_df = spark.createDataFrame(
        [("x", None, 1), (None, None, None)], "a string, b string, value int"
    )
    assert collect_multiset(lookup(df, lookup_df, ["a", "b"], how)) == Counter(expected)


def test_lookup_uses_skew_join_against_aggregated_table(
    spark, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 2 = 0, 0, id % 500)")
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], "inner")
    assert "skew=true" in get_final_plan(joined_df)


def test_running_aggregates_are_correct_across_slice_boundaries(spark, like_a_cluster):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", None, f"key {time % 40}"]),
            "time": time,
            "value": rng.choice([None, time % 97]),
        }
        for time in range(900)
    ]
    value_col = col("value")
    series = Series.of(
        make_df(spark, "key string, time int, value int", rows), ["key"], ["time"]
    )
    assert max_partition_fraction(series.sliced) < 0.25

    result = collect_dicts(
        series.before(sum=total(value_col), most=partial_max(value_col))
        .after(least=partial_min(value_col))
        .rows
    )
    assert len(result) == len(rows)
    for row in result:
        same_key_rows = [
            other
            for other in rows
            if other["key"] == row["key"] and other["value"] is not None
        ]
        preceding = [
            other["value"] for other in same_key_rows if other["time"] < row["time"]
        ]
        following = [
            other["value"] for other in same_key_rows if other["time"] > row["time"]
        ]
        assert row["sum"] == (sum(preceding) if preceding else None)
        assert (row["most"], row["least"]) == (
            max(preceding, default=None),
            min(following, default=None),
        )


def test_repeat_rows_distributes_copies_across_partitions(spark, like_a_cluster):
    df = spark.createDataFrame(
        [("none", 0), ("one", 1), ("many", 400_001)], "name string, copies bigint"
    )
    repeated_df = repeat_rows(df, "copies", number_as="number")
    counts_df = repeated_df.groupBy("name").agg(
        count("*"), count_distinct("number"), F.min("number"), F.max("number")
    )
    assert set(collect_multiset(counts_df)) == {
        ("one", 1, 1, 1, 1),
        ("many", 400_001, 400_001, 1, 400_001),
    }
    assert max_partition_fraction(repeated_df) < 0.5


@pytest.mark.parametrize(
    ("most_words", "most_strangers", "broadcasts"),
    [(10_000, 0.02, True), (100, 0.35, True), (10, 0, False)],
    ids=["roomy", "crowded", "too many to broadcast"],
)
def test_key_prefilter_has_no_false_negatives(
    spark, like_a_cluster, most_words, most_strangers, broadcasts
):
    df = spark.range(50_000).select(
        "id", nullif("id", lit(0)).cast("string").alias("key")
    )
    filtered_df = KeyPrefilter(df.filter("id < 2000"), ["key"], 2000, most_words).sift(
        df
    )
    id_counts = collect_multiset(filtered_df, "id")
    assert all(id_counts[(row_id,)] == 1 for row_id in range(2000))
    assert id_counts.total() - 2000 <= 48_000 * most_strangers
    assert ("Broadcast" in get_final_plan(filtered_df)) == broadcasts


def test_connected_components_match_reference_implementation(spark, like_a_cluster):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(-1, node) for node in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (5000, 5000)]

    expected: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    result_df = components_df.groupBy("cluster").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_multiset(result_df, "nodes") == {
        (tuple(sorted(component)),): 1 for component in expected
    }
