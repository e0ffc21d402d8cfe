"""Core ingestion job: validate delivered records and append each to the processed or quarantine zone.

The quarantine zone is written first, so a run's valid records are never visible without its invalid ones.
To resume an interrupted run, rerun it with the same `run_id` and the same input.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    current_timestamp,
    lit,
    shiftleft,
    shiftright,
    try_sum,
    xxhash64,
)

from vigilake.functions.numbers import row_hash
from vigilake.functions.projection import with_columns_no_inline
from vigilake.functions.rules import (
    Rules,
    is_valid,
    validation_error,
    with_partition_rule,
)
from vigilake.operators.validation import failing, validity_counts
from vigilake.schema import PROCESSED_COLUMNS, QUARANTINE_COLUMNS
from vigilake.session import run_concurrently
from vigilake.sources.deliveries import (
    BAD_HEADER,
    MISSING,
    UNREADABLE,
    Deliveries,
    from_folder,
)
from vigilake.sources.scratch import measured, working_folder
from vigilake.sources.stored import generate_run_id
from vigilake.sources.zones import Zones

log = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 100
_FILE_COUNT_COLUMNS = ("valid_records", "invalid_records")


@dataclass(frozen=True)
class RunCounts:
    """Per-run counts of valid and invalid records, files with a bad header, and missing or unreadable files."""

    valid: int
    invalid: int
    bad_headers: int = 0
    unreadable: int = 0

    @property
    def total(self) -> int:
        """Total number of records read."""
        return self.valid + self.invalid

    @property
    def rejected_files(self) -> int:
        """Number of files that had a bad header or were missing or unreadable."""
        return self.bad_headers + self.unreadable


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingestion run. `files` lists the delivered files with valid_records and invalid_records counts."""

    run_id: str
    zones: Zones
    counts: RunCounts
    files: DataFrame


def ingest_folder(
    spark: SparkSession,
    input_path: str,
    processed_path: str,
    quarantine_path: str,
    manifest: DataFrame | None = None,
    **options,
) -> IngestResult:
    """Ingest a CSV file, or all files in a folder or glob. `options` are passed to `ingest`."""
    return ingest(
        from_folder(spark, input_path, manifest),
        Zones(spark, processed_path, quarantine_path),
        **options,
    )


def ingest(
    deliveries: Deliveries,
    zones: Zones,
    run_id: str | None = None,
    timestamp: Column | None = None,
    **options,
) -> IngestResult:
    """Ingest delivered files. Unusable files are reported without blocking the others.

    The ingestion timestamp defaults to the run's start time. Override it with `timestamp`, for example
    `col("landed_at")`. `options` are passed to `validate_deliveries`.
    """
    run_id = run_id or generate_run_id()
    start_time = zones.start_time(run_id)
    validated = validate_deliveries(
        deliveries, lit(start_time) if timestamp is None else timestamp, **options
    )

    # Parse and validate once, materializing the result to a table that survives executor loss.
    with working_folder(zones.spark) as location:
        aggregates = (
            *record_counts(),
            content_digest(validated.drop("delivery").columns),
        )
        records, valid, invalid, digest = measured(
            validated, *aggregates, location=location
        )
        if valid or invalid or zones.has_started(run_id):
            zones.note_start(run_id, start_time, digest)
        files, counts = write_validated_records(
            deliveries.files, records, RunCounts(valid, invalid), zones, run_id
        )
    return IngestResult(run_id, zones, counts, files)


def dry_run_ingest(deliveries: Deliveries, rules: Rules | None = None) -> DataFrame:
    """Return the `files` DataFrame that `ingest` would produce, without writing anything."""
    return _with_counts(
        deliveries.files, validate_deliveries(deliveries, current_timestamp(), rules)
    )


def route_records(
    records: DataFrame,
    zones: Zones,
    run_id: str | None = None,
    rules: Rules | None = None,
    approved_columns: Sequence[str] = (),
    traceable: bool = False,
) -> RunCounts:
    """Ingest records that are already parsed into the six fields and have an ingestion_timestamp."""
    extra_columns = _extra_columns(approved_columns, traceable)
    if run_id:
        claim_run(records.select(*PROCESSED_COLUMNS, *extra_columns), zones, run_id)
    run_id = run_id or generate_run_id()
    invalid_count = quarantine_rejects(records, zones, run_id, rules, extra_columns)
    valid_records = records.filter(is_valid(with_partition_rule(rules))).select(
        *PROCESSED_COLUMNS, *extra_columns
    )
    counts = RunCounts(zones.processed.append_any(valid_records, run_id), invalid_count)
    _log_counts(run_id, counts)
    return counts


def claim_run(records: DataFrame, zones: Zones, run_id: str) -> None:
    """Register `run_id` with the records' digest. Raises if the ID was already used for different records."""
    zones.note_start(
        run_id,
        zones.start_time(run_id),
        records.agg(content_digest(records.columns)).first()[0],
    )


def quarantine_rejects(
    records: DataFrame,
    zones: Zones,
    run_id: str,
    rules: Rules | None = None,
    extra_columns: Sequence[str] = (),
) -> int:
    """Append a run's invalid records and their validation errors to the quarantine zone, and return the row count."""
    invalid_records = failing(records, with_partition_rule(rules))
    return zones.quarantine.append_any(
        invalid_records.select(*QUARANTINE_COLUMNS, *extra_columns), run_id
    )


def validate_deliveries(
    deliveries: Deliveries,
    timestamp: Column,
    rules: Rules | None = None,
    approved_columns: Sequence[str] = (),
    traceable: bool = False,
) -> DataFrame:
    """Validate delivered records and return them in the zone schema, with the source file_id as `delivery`.

    Extra columns are dropped unless listed in `approved_columns`. If `traceable` is set, each record's
    file_id is also stored in the zones so that its delivery can be rolled back.
    """
    records = deliveries.records(approved_columns).withColumn(
        "ingestion_timestamp", timestamp
    )
    validated = with_columns_no_inline(
        records, {"validation_error": validation_error(with_partition_rule(rules))}
    )
    extra_columns = _extra_columns(approved_columns, traceable)
    return validated.select(
        col("file_id").alias("delivery"), *QUARANTINE_COLUMNS, *extra_columns
    )


def record_counts() -> Sequence[Column]:
    """Return aggregate expressions that count the valid and invalid rows among validated records."""
    return validity_counts(col("validation_error").isNull())[1:]


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for an order-independent hex digest of the rows. Collisions are very unlikely."""
    hash_col = row_hash(0, *map(col, columns))
    hash_halves = (shiftright(hash_col, 32), shiftright(shiftleft(hash_col, 32), 32))
    return F.hex(xxhash64(F.count("*"), *map(try_sum, hash_halves), bit_xor(hash_col)))


def write_validated_records(
    files: DataFrame, records: DataFrame, counts: RunCounts, zones: Zones, run_id: str
) -> tuple[DataFrame, RunCounts]:
    """Append validated records to their zones, and record rejected files in `zones.rejected_files`.

    Tables with no new rows are skipped. Returns the files with their record counts, and the run's final counts.
    """

    def write_records() -> None:
        rows = records.drop("delivery")
        is_accepted = col("validation_error").isNull()
        if counts.invalid:
            zones.quarantine.append(rows.filter(~is_accepted), run_id)
        if counts.valid:
            zones.processed.append(
                rows.filter(is_accepted).drop("validation_error"), run_id
            )

    def report_rejected_files() -> None:
        if log_rejected_files(files):
            table = zones.rejected_files
            count = table.append(
                filter_rejected_files(files).select(*table.schema.names), run_id
            )
            log.warning(
                "Run %s lists its %d rejected files in %s",
                run_id,
                count,
                table.root.path,
            )

    def count_files() -> tuple:
        status = col("status")
        error_aggs = (
            count_if(status == BAD_HEADER),
            count_if(status.isin(MISSING, UNREADABLE)),
        )
        return measured(_with_counts(files, records), *error_aggs)

    _, _, (file_stats, *error_counts) = run_concurrently(
        zones.spark, [write_records, report_rejected_files, count_files]
    )
    final_counts = RunCounts(counts.valid, counts.invalid, *error_counts)
    _log_counts(run_id, final_counts)
    return file_stats, final_counts


def filter_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that have a bad header or are missing or unreadable."""
    return files.filter(col("status").isin(BAD_HEADER, MISSING, UNREADABLE))


def log_rejected_files(files: DataFrame) -> bool:
    """Log up to `_MAX_LOGGED_FILES` rejected files and return whether there were any."""
    rejected_files = (
        filter_rejected_files(files).orderBy("object_key").take(_MAX_LOGGED_FILES)
    )
    for file in rejected_files:
        if file.status == BAD_HEADER:
            header_errors = (file.missing_columns, file.repeated_columns)
            log.warning(
                "Bad header in %s (missing: %s; repeated: %s)",
                file.object_key,
                *header_errors,
            )
        else:
            log.warning(
                "Could not read %s: %s",
                file.object_key,
                file.read_error or "there is no such file",
            )
    return bool(rejected_files)


def _with_counts(files: DataFrame, records: DataFrame) -> DataFrame:
    counts_by_file = records.groupBy(col("delivery").alias("file_id")).agg(
        *record_counts()
    )
    return files.join(counts_by_file, "file_id", "left").fillna(0, _FILE_COUNT_COLUMNS)


def _log_counts(run_id: str, counts: RunCounts) -> None:
    if counts.total:
        log.info(
            "Run %s: %d records, %d valid, %d invalid",
            run_id,
            counts.total,
            counts.valid,
            counts.invalid,
        )
    else:
        log.warning("Run %s found no records and wrote none", run_id)


def _extra_columns(approved_columns: Sequence[str], traceable: bool) -> list[str]:
    return [*approved_columns, "file_id"] if traceable else list(approved_columns)
