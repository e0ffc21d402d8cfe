"""Exact arithmetic on counts, and row hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, struct, when, xxhash64


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative counts using integer division, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide like `floor_div`, but round up."""
    return floor_div(dividend + (divisor - 1), divisor)


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half up to two decimals, or null if `total` is 0."""
    return when(total > 0, floor_div(part * 20_000 + total, total * 2) / 100)


def row_hash(seed: int, *columns: Column) -> Column:
    """Return a null-aware 64-bit hash. Spark's built-in hash skips nulls, so it cannot tell which column was null."""
    return xxhash64(lit(seed), *columns, *(column.isNull() for column in columns))


def row_fingerprint(*columns: Column) -> Column:
    """Return a 128-bit fingerprint, with a collision probability of 10**-14 across a trillion distinct rows."""
    return struct(
        row_hash(1, *columns).alias("high"), row_hash(2, *columns).alias("low")
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the value with the highest count, breaking ties by smallest value."""
    return F.min(struct((-col(count_col)).alias("rarity"), col(value_col)))[value_col]
