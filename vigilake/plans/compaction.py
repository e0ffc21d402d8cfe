"""Compact the small files that appends leave in the processed zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64

from vigilake.functions.numbers import ceil_div
from vigilake.operators.skew import lookup
from vigilake.plans.moves import apply_pending_moves
from vigilake.session import SMALL_SCAN_SETTINGS, tuned
from vigilake.sources.scratch import materialize
from vigilake.sources.stored import (
    ROW_LOCATION_COLUMNS,
    StoredTable,
    get_data_files,
    generate_run_id,
)
from vigilake.sources.zones import Zones

ROWS_PER_FILE = 2_000_000

# Files with at least this fraction of the target row count are not rewritten.
_MIN_FILL_RATIO = 0.75

# Concurrent writers let a task with few studies stream rows to open files instead of buffering and sorting by study.
_CONCURRENT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class CompactionError(RuntimeError):
    """The row counts of the rewritten files do not match the original files, which remain in use."""


def compact(zones: Zones, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact the processed zone and return each study's row and file counts before and after.

    Only small files in studies whose file count can be reduced are read and rewritten. They are replaced only after
    the new row counts are verified, so an interruption at any point loses no data. Refresh the catalog afterwards.
    """
    apply_pending_moves(zones)
    zone, total_rows = zones.processed, F.sum("rows")
    files_before = _count_rows_per_file(zone)
    small_files = files_before.filter(col("rows") < _MIN_FILL_RATIO * rows_per_file)
    studies_to_compact = materialize(
        small_files.groupBy("study_id")
        .agg(
            total_rows.alias("expected"),
            ceil_div(total_rows, rows_per_file).alias("needed"),
            count("*").alias("files"),
        )
        .filter(col("needed") < col("files"))
    )

    def row_counts_match(rewritten: DataFrame) -> bool:
        counts = (
            rewritten.groupBy("study_id")
            .count()
            .join(studies_to_compact, "study_id", "full")
        )
        with tuned(zones.spark):
            return counts.filter(~col("count").eqNullSafe(col("expected"))).isEmpty()

    if files_to_replace := get_data_files(
        small_files.join(studies_to_compact, "study_id", "left_semi")
    ):
        records = zone.read_files(files_to_replace)
        # Partition by a hash of each row's location in the old files. This distributes rows evenly,
        # including exact duplicates, and is deterministic across task retries.
        rewritten = (
            lookup(
                records,
                studies_to_compact.select("study_id", col("needed").alias("_needed")),
                ["study_id"],
            )
            .repartition("study_id", pmod(xxhash64(*ROW_LOCATION_COLUMNS), "_needed"))
            .drop("_needed", *ROW_LOCATION_COLUMNS)
        )
        with tuned(zones.spark, _CONCURRENT_WRITE_SETTINGS | SMALL_SCAN_SETTINGS):
            if not zone.swap(
                files_to_replace, rewritten, generate_run_id(), accept=row_counts_match
            ):
                raise CompactionError(
                    f"Row counts differ after rewriting {zone.root.path}; the old files stay in use"
                )

    files_after = _count_rows_per_file(zone) if files_to_replace else files_before
    summary = _summarize_files_by_study(files_before, "before").join(
        _summarize_files_by_study(files_after, "after"), "study_id"
    )
    return summary.select(
        "study_id", "rows_before", "rows_after", "files_before", "files_after"
    )


def _count_rows_per_file(zone: StoredTable) -> DataFrame:
    """Count the `rows` in each data file without reading any data columns."""
    return materialize(
        zone.read(placed=True)
        .groupBy("study_id", "stored_file")
        .agg(count("*").alias("rows"))
    )


def _summarize_files_by_study(files: DataFrame, suffix: str) -> DataFrame:
    return files.groupBy("study_id").agg(
        F.sum("rows").alias(f"rows_{suffix}"), count("*").alias(f"files_{suffix}")
    )
