"""Deterministically shuffle a corpus into shards balanced by row count, using a Feistel permutation.

Rows are assigned contiguous global row numbers. A keyed permutation maps each number to a position in the shuffled
corpus. Positions are assigned to shards round-robin, so shard and slot are computed directly from the position.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from vigilake.functions.projection import with_columns_no_inline
from vigilake.operators.skew import Series, total
from vigilake.sources.scratch import materialize, measured

FEISTEL_ROUNDS = 6

_BUCKETS_PER_PARTITION = 16
_MAX_BUCKET_BITS = 20
_MIN_SKEWED_BUCKET_ROWS = 1000
_SORT_COLUMNS = ("hashed", "tie")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    key_col: str = "doc_id",
    tiebreak_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add `shard` (int) and `slot` (bigint, contiguous from 0 within each shard) to `docs`.

    Shard row counts differ by at most one. The result depends on the keys and the seed, not on input partitioning
    or order. `tiebreak_cols` breaks ties between duplicate or null keys, and rows that are still tied each get their
    own slot. Texts may be null, empty or of any length; empty input returns no rows. Existing `shard` and `slot`
    columns are replaced, and all other columns pass through regardless of name.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, n_rows = assign_row_numbers(
        docs.drop("shard", "slot"), key_col, tiebreak_cols
    )
    permuted = with_columns_no_inline(
        numbered,
        {"position": feistel_permute(docs.sparkSession, col("number"), n_rows, seed)},
    )
    position = col("position")
    return permuted.select(
        "row.*",
        (position % n_shards).cast("int").alias("shard"),
        _int_div(position, n_shards).alias("slot"),
    )


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """Range-partition and sort the output of `assign_shards` by shard and slot. A large shard spans multiple tasks."""
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as Parquet to a new `shard=N` directory. Reading its files in name order preserves slot order."""
    sort_by_shard(sharded).write.partitionBy("shard").parquet(path)


def assign_row_numbers(
    df: DataFrame, key_col: str, tiebreak_cols: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return each row as a `row` struct with its zero-based `number` in key hash order, and the total row count.

    The hash range is split into buckets. A first pass reads only the key to count the rows per bucket, and each bucket
    is then numbered from its offset. This avoids both a global sort and moving all rows to one task. A bucket that a
    hot key has skewed beyond the average partition size is numbered in slices, with the same result.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min(
        (n_partitions * _BUCKETS_PER_PARTITION).bit_length(), _MAX_BUCKET_BITS
    )
    key_hash = xxhash64(key_col)
    bucketed = df.select(
        struct("*").alias("row"),
        key_hash.alias("hashed"),
        xxhash64(*tiebreak_cols, key_col).alias("tie"),
        shiftright(key_hash, 64 - bucket_bits).alias("bucket"),
    )

    # There is one row per bucket, which bounds the size of both this unpartitioned window and the broadcast.
    running_total = F.sum("count").over(Window.orderBy("bucket"))
    bucket_sizes = (
        bucketed.groupBy("bucket")
        .count()
        .withColumn("offset", running_total - col("count"))
    )
    offsets, *stats = measured(bucket_sizes, F.sum("count"), F.max("count"))
    n_rows, max_bucket_size = (value or 0 for value in stats)

    skew_threshold = max(n_rows // n_partitions, _MIN_SKEWED_BUCKET_ROWS)
    if max_bucket_size <= skew_threshold:
        ranked = _rank_within_buckets(bucketed)
    else:
        skewed_buckets = broadcast(offsets.filter(col("count") > skew_threshold))
        ranked_skewed = _rank_skewed_buckets(
            bucketed.join(skewed_buckets, "bucket", "left_semi")
        )
        ranked = _rank_within_buckets(
            bucketed.join(skewed_buckets, "bucket", "left_anti")
        ).unionByName(ranked_skewed)
    row_number = col("offset") + col("rank")
    return (
        ranked.join(broadcast(offsets), "bucket").select(
            "row", row_number.alias("number")
        ),
        n_rows,
    )


def feistel_permute(
    spark: SparkSession, index: Column, domain_size: int, seed: int
) -> Column:
    """Map `index` through a keyed permutation of 0 to `domain_size` - 1.

    The Feistel network permutes the domain padded to the smallest perfect square that contains it. Out-of-range
    outputs are re-encrypted until they are in range (cycle walking; Black and Rogaway, 2002).
    """
    radix = math.isqrt(max(domain_size - 1, 0)) + 1
    walk_steps = array_repeat(
        lit(0), _max_cycle_walk_length(spark, domain_size, radix, seed)
    )
    return aggregate(
        walk_steps,
        _feistel_encrypt(index, radix, seed),
        lambda acc, _: when(acc < domain_size, acc).otherwise(
            _feistel_encrypt(acc, radix, seed)
        ),
    )


def _rank_within_buckets(bucketed: DataFrame) -> DataFrame:
    return bucketed.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("bucket").orderBy(*_SORT_COLUMNS)) - 1,
    )


def _rank_skewed_buckets(bucketed: DataFrame) -> DataFrame:
    # Duplicate rows need unique ids to be split across slices. Materialize the ids to keep them stable on task retries.
    with_ids = materialize(bucketed.withColumn("copy", monotonically_increasing_id()))
    ranked = (
        Series.of(with_ids, ["bucket"], [*_SORT_COLUMNS, "copy"])
        .before(rank=total(lit(1)))
        .rows
    )
    return ranked.fillna(0, ["rank"]).drop("copy")


def _feistel_encrypt(index: Column, radix: int, seed: int) -> Column:
    def apply_round(value: Column, round_number: Column) -> Column:
        left = _int_div(value, radix)
        right = value % radix
        return (
            right * radix
            + (left + pmod(xxhash64(lit(seed), round_number, right), lit(radix)))
            % radix
        )

    return aggregate(
        sequence(lit(1), lit(FEISTEL_ROUNDS)), index.cast("bigint"), apply_round
    )


def _max_cycle_walk_length(
    spark: SparkSession, domain_size: int, radix: int, seed: int
) -> int:
    """Return the longest run of out-of-range values on any cycle. At most 2 * `radix` exist, so all are checked."""
    active_walks = spark.range(domain_size, radix * radix).select(
        col("id").alias("origin"), col("id").alias("at")
    )
    steps = 0
    while not active_walks.isEmpty():
        advanced = with_columns_no_inline(
            active_walks, {"at": _feistel_encrypt(col("at"), radix, seed)}
        )
        active_walks = advanced.filter(
            (col("at") >= domain_size) & (col("at") != col("origin"))
        )
        steps = steps + 1
    return steps


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("bigint"))
