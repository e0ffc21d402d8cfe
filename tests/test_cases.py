"""Tests for the key prefilter that lets the current case table compare only cases with multiple versions."""

import pytest
from pyspark.sql.functions import lit, nullif

from tests.support import collect_multiset, make_df
from vigilake.operators.sieve import KeyPrefilter


@pytest.fixture
def batch(spark):
    return lambda *records: make_df(spark, "processed_history", list(records))


@pytest.mark.parametrize(
    "most_words", [10_000, 10, 1], ids=["roomy", "crowded", "too many to broadcast"]
)
def test_prefilter_split_assigns_each_row_to_exactly_one_output(
    spark, like_a_cluster, most_words
):
    df = spark.range(5000).select(
        "id", nullif("id", lit(0)).cast("string").alias("key")
    )
    prefilter = KeyPrefilter(df.filter("id < 50"), ["key"], 200, most_words)
    candidates, unmatched = (
        collect_multiset(split_df, "id") for split_df in prefilter.split(df)
    )
    assert candidates + unmatched == collect_multiset(df, "id")
    assert all((row_id,) in candidates for row_id in range(50))
    assert unmatched.total() > 4500
