"""Prefilter a large table to the rows that may have a matching key, before any shuffle where possible."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from vigilake.operators.skew import lookup
from vigilake.session import SMALL_SCAN_SETTINGS, tuned
from vigilake.sources.scratch import measured

# Maximum number of rows in a broadcast Bloom filter. Each row holds a word index and its bits.
MAX_FILTER_WORDS = 2**21

# The false positive rate is about 1% at 4 keys per word, and about one in three at 24.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 24
_BITS_PER_KEY = 3

# Sized so that each task counts about a million hashes, both before and after the shuffle.
_HASH_COUNT_SETTINGS = SMALL_SCAN_SETTINGS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"
}


@dataclass(frozen=True, eq=False)
class KeyPrefilter:
    """Null-safe filter that passes every row whose `keys` occur in `wanted`, plus some false positives.

    Up to 50 million keys are broadcast as a bounded-size Bloom filter, stored as a table of 64-bit
    words. Larger key sets use a shuffle join. `count` is the row count of `wanted`, or an upper bound.
    Both strategies compare only hashes, so downstream code must compare the actual keys.
    """

    wanted: DataFrame
    keys: Sequence[str]
    count: int
    most_words: int = MAX_FILTER_WORDS

    def sift(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter. Rows with the same key all pass or all fail."""
        return self._select(df, passing=True)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into the rows that pass the filter and the rest, whose keys are definitely not in `wanted`."""
        return self.sift(df), self._select(df, passing=False)

    def _select(self, df: DataFrame, passing: bool) -> DataFrame:
        key_hash = xxhash64(*self.keys).alias("_hash")
        candidates = df.select("*", key_hash)
        hashes = self.wanted.select(key_hash)
        if self.count > self.most_words * _MAX_KEYS_PER_WORD:
            return lookup(
                candidates,
                hashes.distinct(),
                ["_hash"],
                "left_semi" if passing else "left_anti",
            ).drop("_hash")

        num_words = min(self.count // _KEYS_PER_WORD + 1, self.most_words)
        bits = col("_bits")
        bloom_filter = (
            _with_bloom_bits(hashes, num_words)
            .groupBy("_word")
            .agg(bit_or(bits).alias("_set"))
        )
        probed = _with_bloom_bits(candidates, num_words).join(
            broadcast(bloom_filter), "_word", "inner" if passing else "left"
        )
        matched_bits = col("_set").bitwiseAND(bits)
        return probed.filter(
            matched_bits == bits if passing else ~matched_bits.eqNullSafe(bits)
        ).select(*df.columns)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into possible duplicates and rows with definitely unique keys, by counting key hashes."""
    hashed = df.withColumn("_keys", xxhash64(*keys))
    with tuned(df.sparkSession, _HASH_COUNT_SETTINGS):
        duplicate_hashes, count = measured(
            hashed.groupBy("_keys").count().filter(col("count") > 1), F.count("*")
        )
    candidates, unique_rows = KeyPrefilter(duplicate_hashes, ["_keys"], count).split(
        hashed
    )
    return candidates.drop("_keys"), unique_rows.drop("_keys")


def _with_bloom_bits(df: DataFrame, num_words: int) -> DataFrame:
    """Add each key's word index (`_word`) and bit mask (`_bits`), derived from separate parts of the hash."""
    bit_positions = (
        shiftright("_hash", 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    bits = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    return df.withColumns(
        {
            "_word": pmod(shiftright("_hash", 6 * _BITS_PER_KEY), num_words),
            "_bits": bits,
        }
    )
