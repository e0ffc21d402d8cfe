"""Read delivered CSV files, parsing each against its own header.

Spark's CSV reader applies one header to every file in a scan, which silently misaligns columns
when a sender orders them differently. This module reads files as text and attaches each file's
header to its lines, so a single job can handle any mix of layouts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    when,
    xxhash64,
    zeroifnull,
)

from vigilake.functions.csv import cell_value, split_cells, parse_header, is_blank_line
from vigilake.functions.numbers import floor_div
from vigilake.functions.projection import with_columns_no_inline
from vigilake.schema import FIELDS
from vigilake.sources.raw_files import (
    SPLIT_BYTES,
    inspect_files,
    list_files,
    read_blocks,
)
from vigilake.sources.scratch import measured

# Uploads under this key prefix are ingested regardless of file extension.
WATCHED_PREFIX = "raw/adverse_events/"

# Process a file backlog in batches of about this size, so a failure loses only one batch of work.
BYTES_PER_BATCH = 256 * 2**30

IGNORED = "ignored"
EMPTY = "empty"
BAD_HEADER = "bad_header"
USABLE = "usable"
MISSING, UNREADABLE = "missing", "unreadable"

_LINE_END = r"(?:\r\n|\r|\n)?"
# Skip an optional byte-order mark and leading blank lines, then capture the header.
_HEADER_PATTERN = r"\A\uFEFF?+(?: *+[\r\n])*+([^\r\n]*+)"
_HAS_RECORDS_PATTERN = _HEADER_PATTERN + r"[ \r\n]*+(?!\z)"
_LINE_PATTERN = r"(?!\z)([^\r\n]*+)" + _LINE_END
# Group 2 captures a block of about 64K characters, ending on a line boundary. The first match skips the header.
_LINE_BLOCK_PATTERN = (
    rf"(?:{_HEADER_PATTERN}{_LINE_END})?+((?s).{{1,65536}}+[^\r\n]*+{_LINE_END})"
)

_FILE_METADATA_COLUMNS = ("file_id", "landed_at", "header", "places")


@dataclass(frozen=True)
class Deliveries:
    """Metadata and data lines for a set of delivered files.

    `files` has one row per file: file_id, object_key, landed_at, header, status, missing_columns,
    repeated_columns, read_error and any caller-supplied columns. `lines` has one row per line of
    the usable files, excluding headers: file_id, landed_at, header, line and `places` (the header
    indices of the six required fields).
    """

    files: DataFrame
    lines: DataFrame

    def records(self, approved_columns: Sequence[str] = ()) -> DataFrame:
        """Parse lines into records: file_id, landed_at, the six required fields and any approved columns.

        All other columns are dropped because they may contain PII.
        """
        has_record, cells, selected_cells, values = _build_parsing_expressions(
            tuple(approved_columns)
        )
        records_df = self.lines.filter(has_record).withColumn("cells", cells)
        return records_df.select("file_id", "landed_at", *selected_cells).select(
            "file_id", "landed_at", *values
        )


def is_watched(prefix: str = WATCHED_PREFIX) -> Column:
    """Check whether an upload's object_key is under the ingestion prefix."""
    return col("object_key").startswith(prefix)


def from_uploads(uploads: DataFrame, prefix: str = WATCHED_PREFIX) -> Deliveries:
    """Read files from a table with columns file_id, object_key, landed_at and content (the file text)."""
    header = parse_header(regexp_extract("content", _HEADER_PATTERN, 1))
    inspected_df = with_columns_no_inline(
        uploads,
        {"header": header, "has_records": col("content").rlike(_HAS_RECORDS_PATTERN)},
    )
    blocks = regexp_extract_all("content", lit(_LINE_BLOCK_PATTERN), 2)
    blocks_df = (
        inspected_df.filter(
            is_watched(prefix) & col("has_records") & _is_valid_header()
        )
        .withColumn("places", _field_indices())
        .select(*_FILE_METADATA_COLUMNS, posexplode(blocks).alias("block_no", "block"))
        # Repartition by block rather than by file to spread a very large file across many tasks.
        .repartition("file_id", "block_no")
    )
    files_df = inspected_df.drop("content").withColumn(
        "read_error", lit(None).cast("string")
    )
    skip_status = when(~is_watched(prefix), IGNORED).when(
        col("has_records").isNull(), MISSING
    )
    return Deliveries(
        _with_file_status(files_df, skip_status), _explode_lines(blocks_df)
    )


def from_folder(
    spark: SparkSession,
    location: str,
    manifest_df: DataFrame | None = None,
    section_bytes: int = SPLIT_BYTES,
) -> Deliveries:
    """Read a file, a glob or a directory (recursively), without filtering by file name, size or age.

    Files are identified by path and modification time, unless `manifest_df` maps their file_name
    to a file_id, object_key and landed_at.
    """
    files_df = as_uploads(inspect_files(list_files(spark, location)))
    if manifest_df is not None:
        override_columns = ("file_id", "object_key", "landed_at")
        overrides_df = manifest_df.select(
            "file_name", struct(*override_columns).alias("listed")
        )
        joined_df = files_df.withColumn(
            "file_name", substring_index("path", "/", -1)
        ).join(overrides_df, "file_name", "left")
        files_df = joined_df.withColumns(
            {name: coalesce(f"listed.{name}", name) for name in override_columns}
        ).select(files_df.columns)
    return _read_files(*_stored(files_df), section_bytes=section_bytes)


def from_paths(
    uploads: DataFrame, bytes_per_batch: int = BYTES_PER_BATCH
) -> list[Deliveries]:
    """Read the file at each row's `path`, batching by total size. Empty input yields no batches.

    Each row must also have a unique file_id, an object_key and a landed_at.
    """
    cores = uploads.sparkSession.sparkContext.defaultParallelism
    files_df, file_count, total_bytes = _stored(
        inspect_files(uploads.repartition(cores, "file_id"))
    )
    num_batches = min(file_count, total_bytes // bytes_per_batch + 1)
    batch_id = pmod(xxhash64("file_id"), lit(num_batches))
    return [
        _read_files(
            files_df.filter(batch_id == i),
            file_count // num_batches,
            total_bytes // num_batches,
        )
        for i in range(num_batches)
    ]


def as_uploads(listing_df: DataFrame, root: str | None = None) -> DataFrame:
    """Add file_id, landed_at and object_key (the path, relative to an absolute `root` if given) to a file listing."""
    return listing_df.withColumns(
        {
            "file_id": xxhash64("path", "modified_ns"),
            "object_key": substr("path", lit(len(root.rstrip("/")) + 2 if root else 1)),
            "landed_at": timestamp_micros(floor_div(col("modified_ns"), 1000)),
        }
    )


def _stored(inspected_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize inspected files with their status, and return them with the file count and total bytes."""
    skip_status = when(col("size_bytes").isNull(), MISSING).when(
        col("read_error").isNotNull(), UNREADABLE
    )
    files_df = with_columns_no_inline(
        inspected_df, {"header": _parse_header_line()}
    ).drop("header_line")
    return measured(
        _with_file_status(files_df, skip_status),
        count("*"),
        zeroifnull(F.sum("size_bytes")),
    )


def _read_files(
    files_df: DataFrame,
    file_count: int,
    total_bytes: int,
    section_bytes: int = SPLIT_BYTES,
) -> Deliveries:
    usable_df = files_df.filter(col("status") == USABLE).withColumn(
        "places", _field_indices()
    )
    blocks_df = read_blocks(
        usable_df, _FILE_METADATA_COLUMNS, file_count, total_bytes, section_bytes
    )
    return Deliveries(
        files_df.drop("path", "compression", "body_start"), _explode_lines(blocks_df)
    )


def _explode_lines(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.select(
        *_FILE_METADATA_COLUMNS,
        explode(regexp_extract_all("block", lit(_LINE_PATTERN))).alias("line"),
    )


def _with_file_status(files_df: DataFrame, skip_status: Column) -> DataFrame:
    status = (
        skip_status.when(~col("has_records"), EMPTY)
        .when(_is_valid_header(), USABLE)
        .otherwise(BAD_HEADER)
    )
    return (
        files_df.withColumn("status", status)
        .withColumns(_header_errors())
        .drop("has_records")
    )


# Cache these expressions because building them takes longer than evaluating them on a small batch.
@cache
def _build_parsing_expressions(
    approved_columns: tuple[str, ...],
) -> tuple[Column, Column, list[Column], list[Column]]:
    """Build expressions for the non-blank line filter, the cell array, the selected cells and their values."""
    indices = {name: get("places", index) for index, name in enumerate(FIELDS)}
    indices |= {name: _column_index(name) for name in approved_columns}
    selected_cells = [
        get("cells", cell_index).alias(name) for name, cell_index in indices.items()
    ]
    values = [cell_value(col(name)).alias(name) for name in indices]
    return ~is_blank_line(col("line")), split_cells(col("line")), selected_cells, values


@cache
def _parse_header_line() -> Column:
    return parse_header(col("header_line"))


@cache
def _header_errors() -> dict[str, Column]:
    return {
        "missing_columns": _invalid_header_fields(lambda occurrences: occurrences == 0),
        "repeated_columns": _invalid_header_fields(lambda occurrences: occurrences > 1),
    }


@cache
def _is_valid_header() -> Column:
    return sort_array(F.filter("header", lambda name: name.isin(*FIELDS))) == lit(
        sorted(FIELDS)
    )


def _invalid_header_fields(is_invalid_count: Callable[[Column], Column]) -> Column:
    """For a bad header, list the required fields whose occurrence count satisfies `is_invalid_count`."""
    invalid_fields = F.filter(
        lit(list(FIELDS)),
        lambda field: is_invalid_count(
            size(F.filter("header", lambda name: name == field))
        ),
    )
    return when(
        (col("status") == BAD_HEADER) & (size(invalid_fields) > 0),
        array_join(invalid_fields, ","),
    )


@cache
def _field_indices() -> Column:
    return array(*map(_column_index, FIELDS))


def _column_index(name: str) -> Column:
    """Return a column's zero-based index in the header, or -1 if it is absent."""
    return array_position("header", name.lower()).cast("int") - 1
