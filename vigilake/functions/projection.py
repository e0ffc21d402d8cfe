"""A projection that the optimizer does not inline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, for expensive expressions used by many predicates. New columns come last.

    Spark inlines a plain projection into every predicate of a downstream filter, which means dozens
    of copies for the validation rules. Wrapping the expressions in a generator evaluates each once.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(struct_col))
    )
