"""Reconcile row counts across multiple states of the data."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from vigilake.sources.scratch import materialize


def compare_counts_by_key(
    keys: Sequence[str], *extra_aggs: Column, **named_dfs: DataFrame
) -> DataFrame:
    """Return one row per key found in any DataFrame, with a count column named after each DataFrame.

    `extra_aggs` can reference columns from any of the DataFrames. Null keys are grouped like any other value.
    """
    labelled_dfs = (df.withColumn("state", lit(name)) for name, df in named_dfs.items())
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    return combined.groupBy(*keys).agg(
        *(count_if(col("state") == name).alias(name) for name in named_dfs), *extra_aggs
    )


def count_before_and_after(
    keys: Sequence[str],
    read: Callable[[], DataFrame],
    apply_change: Callable[[], object],
    **after_aggs: Column
) -> DataFrame:
    """Count stored rows by key before and after calling `apply_change`, as `rows_before` and `rows_after`.

    `after_aggs` are computed after the change and are null for keys with no remaining rows.
    """
    before = materialize(read().groupBy(*keys).agg(count("*").alias("rows_before")))
    apply_change()
    aliased_aggs = (aggregate.alias(name) for name, aggregate in after_aggs.items())
    after = read().groupBy(*keys).agg(count("*").alias("rows_after"), *aliased_aggs)
    counts = (
        zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    )
    grouped = before.unionByName(after, allowMissingColumns=True).groupBy(*keys)
    return grouped.agg(*counts, *(F.max(name).alias(name) for name in after_aggs))
