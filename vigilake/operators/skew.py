"""Skew-resistant joins and windows, for data where one key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from vigilake.sources.scratch import measured

_COPIES_PER_BLOCK = 50_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has one row per key. The join is null-safe, and key column types must match.

    The join key is a hash of the keys, and the actual keys are then compared on the matched rows.
    A single number sorts several times faster than multiple strings. It also forces a shuffle of the
    lookup table even if it was just aggregated by the keys, which adaptive query execution needs in
    order to split a hot key. A small table is broadcast as usual.
    """
    key, lookup_key = struct(*keys), col("_key")
    entries = lookup_df.withColumn("_key", key).drop(*keys)
    # Use `between` because Spark would treat an equality as a second join key.
    join_condition = (xxhash64(key) == xxhash64(lookup_key)) & key.between(
        lookup_key, lookup_key
    )
    if how == "inner":
        # With a true inner join, Spark may broadcast `df` based on a size estimate that is far too low.
        return (
            df.join(entries, join_condition, "left")
            .filter(key.eqNullSafe(lookup_key))
            .drop("_key")
        )
    return df.join(entries, join_condition, how).drop("_key")


def group_by_hash_first(df: DataFrame, *keys: str) -> GroupedData:
    """Group by the keys, with their hash (`_order`) as the leading grouping column.

    Spark uses sort aggregation for the min or max of a string, and its fast prefix comparison covers only
    the first eight bytes of the first key. That is ineffective for IDs with a common prefix.
    """
    return df.groupBy(xxhash64(*keys).alias("_order"), *keys)


def repeat_rows(df: DataFrame, count_col: str, number_as: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, numbering the copies from 1.

    Copies are generated in blocks, so that a row with a very large count is spread across many tasks.
    """
    block_starts = sequence(lit(1), col(count_col), lit(_COPIES_PER_BLOCK))
    block = sequence(
        "_start", least(col("_start") + (_COPIES_PER_BLOCK - 1), col(count_col))
    )
    return (
        df.filter(col(count_col) > 0)
        .withColumn("_start", explode(block_starts))
        .repartition(*df.columns, "_start")
        .withColumn(number_as, explode(block))
        .drop("_start", count_col)
    )


@dataclass(frozen=True, eq=False)
class PartialAggregate:
    """An aggregate that can be computed per partition of a series and then merged. Null if there are no values."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> PartialAggregate:
    """Return a partial aggregate for the sum of the non-null values."""
    return PartialAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def partial_max(value: Column) -> PartialAggregate:
    """Return a partial aggregate for the maximum non-null value."""
    return PartialAggregate(value, F.max, greatest)


def partial_min(value: Column) -> PartialAggregate:
    """Return a partial aggregate for the minimum non-null value."""
    return PartialAggregate(value, F.min, least)


@dataclass(frozen=True, eq=False)
class Series:
    """Skew-resistant running aggregates over the ordered rows of each key.

    A plain window sends all rows of a key to one task. This class range-partitions the rows into equally
    sized slices, runs the windows within each slice, and propagates only the per-slice aggregates.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    split_keys: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Series":
        """Range-partition `df` in ascending order. The `order_by` columns must uniquely identify a row within a key."""
        partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
        sliced, has_multiple_slices = measured(
            partitioned, F.min("_slice") < F.max("_slice")
        )
        return cls(
            sliced,
            keys,
            order_by,
            _find_boundary_keys(sliced, keys) if has_multiple_slices else None,
        )

    @classmethod
    def of_few(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Series":
        """Like `of`, but without a shuffle, for data known to fit in a single partition."""
        return cls(df.coalesce(1).withColumn("_slice", lit(0)), keys, order_by, None)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop("_slice")

    def before(self, **aggregates: PartialAggregate) -> "Series":
        """Add columns that aggregate the preceding rows with the same key."""
        return self._running(aggregates, asc)

    def after(self, **aggregates: PartialAggregate) -> "Series":
        """Add columns that aggregate the following rows with the same key."""
        return self._running(aggregates, desc)

    def _running(
        self,
        aggregates: dict[str, PartialAggregate],
        direction: Callable[[str], Column],
    ) -> "Series":
        def build_preceding_window(
            partition_by: Sequence[str], order_by: Sequence[str]
        ):
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        slice_keys = [*self.keys, "_slice"]
        row_window = build_preceding_window(slice_keys, self.order)
        slice_window = build_preceding_window(self.keys, ["_slice"])
        local_results = self.sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(row_window)
                for name, agg in aggregates.items()
            }
        )
        if self.split_keys is None:
            return replace(self, sliced=local_results)

        # A slice boundary splits at most one key, so both broadcasts have fewer rows than there are shuffle partitions.
        slice_totals = (
            lookup(self.sliced, broadcast(self.split_keys), self.keys, "left_semi")
            .groupBy(*slice_keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_totals = slice_totals.select(
            *slice_keys,
            F.count("*").over(slice_window).alias("_passed"),
            struct(
                *(
                    agg.aggregate(col(name)).over(slice_window).alias(name)
                    for name, agg in aggregates.items()
                )
            ).alias("_carried"),
        ).filter(col("_passed") > 0)
        merged = lookup(
            local_results, broadcast(preceding_totals), slice_keys
        ).withColumns(
            {
                name: agg.combine(col(name), col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
        return replace(self, sliced=merged.drop("_passed", "_carried"))


def _find_boundary_keys(sliced: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that span multiple slices, or None. Only each slice's first and last keys need checking."""
    key = struct(*keys)
    slice_bounds = sliced.groupBy("_slice").agg(
        array_distinct(array(F.min(key), F.max(key))).alias("outermost")
    )
    spanning_keys = (
        slice_bounds.select(inline("outermost"))
        .groupBy(*keys)
        .count()
        .filter(col("count") > 1)
    )
    boundary_keys, count = measured(spanning_keys, F.count("*"))
    return boundary_keys if count else None
