"""Helpers for running vectorised code on a DataFrame's Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from vigilake.llm.corpus import SHUFFLE_CLEANUP_CONF
from vigilake.session import overriding

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_WORD_COUNT_CHUNK_BYTES = 8 << 20
_BYTES_PER_ROW = 256
_ROUNDING_STEP = 2.0**-20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding about `limit` bytes of `column`. Oversized values are not split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        boundaries = np.append(
            run_starts((np.cumsum(row_sizes) - row_sizes) // limit), batch.num_rows
        )
        for start, end in pairwise(boundaries):
            yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func`, which returns a dict of columns, to each chunk of `df`. The `text` column must be non-null."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in iter_chunks(batches, limit)
        ),
        schema,
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that takes an array of non-null strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)


def count_words(df: DataFrame, tokenizer: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Return each `word` with its `count`. Partial aggregation shuffles a frequent word only once per task."""

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        words, counts = pc.value_counts(tokenizer(chunk["text"])).flatten()
        return {"word": words, "count": counts}

    partial_counts_df = map_chunks(
        df.select("text"),
        count_chunk,
        "word string, count bigint",
        _WORD_COUNT_CHUNK_BYTES,
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def sum_partition_vectors(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int
) -> np.ndarray:
    """Compute a vector for each partition with `func` and return the element-wise sum.

    The sum shuffles by position, so the driver receives one vector regardless of the number of tasks.
    Values are first rounded to multiples of `_ROUNDING_STEP`, which makes sums up to 2 ** 33 order-independent.
    """

    def emit_nonzero_entries(batches):
        vector = (
            np.round(np.asarray(func(batches), np.float64).ravel() / _ROUNDING_STEP)
            * _ROUNDING_STEP
        )
        positions = np.flatnonzero(vector)
        yield pa.record_batch({"position": positions, "value": vector[positions]})

    with overriding(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        entries_df = df.mapInArrow(
            emit_nonzero_entries, "position bigint, value double"
        )
        sums = (
            entries_df.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
        )
    total = np.zeros(length)
    total[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return total


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def flatten_list_column(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parent row indices and element values."""
    return (
        pc.list_parent_indices(list_array).to_numpy(),
        pc.list_flatten(list_array).to_numpy(),
    )
