"""The two output zones for records: processed and quarantine."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vigilake.schema import (
    PROCESSED,
    PROCESSED_SCHEMA,
    QUARANTINE,
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
)
from vigilake.sources.folders import Folder
from vigilake.sources.stored import StoredTable, validate_run_id

REJECTED_FILE_SCHEMA = (
    "file_id bigint, object_key string, landed_at timestamp, status string, "
    "missing_columns string, repeated_columns string, read_error string"
)

_FILENAME_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


class Zones:
    """The processed zone, partitioned by study, and the quarantine zone.

    The `audit` folder holds run metadata, such as which files were unreadable. It is stored
    inside the quarantine folder, under a hidden name that readers of the zone ignore.
    """

    def __init__(self, spark: SparkSession, processed_path: str, quarantine_path: str):
        self.spark = spark
        self.processed = StoredTable(
            spark, processed_path, PROCESSED_SCHEMA, partition_by=["study_id"]
        )
        self.quarantine = StoredTable(spark, quarantine_path, QUARANTINE_SCHEMA)
        self.by_name = {QUARANTINE: self.quarantine, PROCESSED: self.processed}
        self.audit = self.quarantine.root / "_audit"
        self.rejected_files = StoredTable(
            spark, (self.audit / "rejected_files").path, REJECTED_FILE_SCHEMA
        )

    def read(self) -> DataFrame:
        """Read the current records of both zones, labeled with a `zone` column."""
        return union_zones(self.processed.read(), self.quarantine.read()).select(
            "zone", *QUARANTINE_COLUMNS
        )

    def read_appended(self, run_id: str) -> DataFrame:
        """Read the records a run appended, labeled with a `zone` column."""
        appended_df = union_zones(
            self.processed.read_appended(run_id), self.quarantine.read_appended(run_id)
        )
        return appended_df.select("zone", *QUARANTINE_COLUMNS)

    def start_time(self, run_id: str) -> datetime:
        """Return when a run first started, or the current time if `note_start` has not been called for it."""
        markers = self._start_of(run_id).names()
        if not markers:
            return datetime.now(UTC)
        return datetime.strptime(
            markers[0].partition("_")[0], _FILENAME_TIMESTAMP_FORMAT
        ).replace(tzinfo=UTC)

    def note_start(self, run_id: str, started_at: datetime, fingerprint: str) -> None:
        """Record a run's start time and input fingerprint, rejecting different input under the same run id.

        Writes are idempotent per run, so records added after the first attempt would be silently skipped.
        """
        marker_folder = self._start_of(run_id)
        if not (markers := marker_folder.names()):
            marker_folder.mark(
                f"{started_at.astimezone(UTC).strftime(_FILENAME_TIMESTAMP_FORMAT)}_{fingerprint}"
            )
        elif markers[0].partition("_")[2] != fingerprint:
            raise ValueError(
                f"Run {run_id} was started on other records. New files need a run id of their own."
            )

    def has_started(self, run_id: str) -> bool:
        """Return whether `note_start` has been called for a run."""
        return self._start_of(run_id).exists()

    def _start_of(self, run_id: str) -> Folder:
        return self.audit / f"starts/{validate_run_id(run_id)}"


def union_zones(processed_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Union both zones with a `zone` column, so that a single aggregation can replace an outer join."""
    return processed_df.withColumn("zone", lit(PROCESSED)).unionByName(
        quarantine_df.withColumn("zone", lit(QUARANTINE)), allowMissingColumns=True
    )
