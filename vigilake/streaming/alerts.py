"""Streaming alerts for high-severity records and missed ingest runs.

Neither job can use a watermark, since duplicate records and run log entries can arrive arbitrarily
late. Their state is therefore kept in tables rather than in the executors' state stores.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from vigilake.functions.dates import reporting_lag, to_utc_date
from vigilake.functions.rules import Rules, is_valid
from vigilake.functions.severity import is_high_severity
from vigilake.operators.duplicates import find_new_records
from vigilake.operators.sieve import KeyPrefilter
from vigilake.operators.triggers import PICKUP_DEADLINE, find_missed_uploads
from vigilake.plans.incremental import FIRST_LOAD
from vigilake.schema import FIELDS, RECORD_DDL
from vigilake.sources.deliveries import WATCHED_PREFIX, is_watched
from vigilake.sources.scratch import materialize, measured
from vigilake.sources.stored import ROW_LOCATION_COLUMNS, StoredTable
from vigilake.streaming.batches import MicroBatch, start_stream
from vigilake.streaming.memory import RecordStateStore

_RUN_START_SCHEMA = "object_key string, started_at timestamp, day string"


class HighSeverityAlerts:
    """Emits one alert for each new severe or life-threatening record, ignoring duplicates."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, f"{path}/table", f"{RECORD_DDL}, days_to_report bigint"
        )
        self.known = RecordStateStore(spark, f"{path}/known", RECORD_DDL)
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self,
        records_df: DataFrame,
        history_df: DataFrame,
        interval: str | None = None,
        rules: Rules | None = None,
    ) -> StreamingQuery:
        """Start or resume alerting on a record stream. Records in `history_df` at the first start raise no alerts."""

        def process_batch(batch: MicroBatch) -> None:
            batch_df, row_count = measured(batch.rows, count("*"))
            if row_count:
                new_df = find_new_records(
                    batch_df,
                    KeyPrefilter(batch_df, FIELDS, row_count).sift(
                        self.known.near(batch_df)
                    ),
                )
                self.table.append(
                    new_df.withColumn("days_to_report", reporting_lag()), batch.run_id
                )
                self.known.add(
                    self.table.read_appended(batch.run_id).select(*FIELDS), batch.run_id
                )

        self.known.add(
            history_df.filter(is_high_severity()).select(*FIELDS), FIRST_LOAD
        )
        high_severity_df = records_df.filter(
            is_high_severity() & is_valid(rules)
        ).select(*FIELDS)
        return start_stream(high_severity_df, process_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Read all alerts emitted so far."""
        return self.table.read()


class MissedIngestAlerts:
    """Tracks uploads with no ingest run started by the deadline, which suggests a lost trigger."""

    def __init__(
        self, spark: SparkSession, path: str, deadline: timedelta = PICKUP_DEADLINE
    ):
        self.waiting = StoredTable(
            spark,
            f"{path}/waiting",
            "file_id bigint, object_key string, landed_at timestamp",
        )
        self.run_starts = StoredTable(
            spark, f"{path}/run_starts", _RUN_START_SCHEMA, partition_by=["day"]
        )
        self.deadline = deadline
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self,
        uploads_df: DataFrame,
        runs_df: DataFrame,
        interval: str | None = None,
        prefix: str = WATCHED_PREFIX,
    ) -> StreamingQuery:
        """Start or resume matching the upload stream against the run stream; either side may arrive first.

        Each batch matches pending uploads against its new runs only, and new uploads against the relevant day partitions.
        """

        def process_batch(batch: MicroBatch) -> None:
            is_run = col("started_at").isNotNull()
            batch_df, run_count, upload_count = measured(
                batch.rows, count_if(is_run), count("file_id")
            )
            if run_count:
                self._note_runs(
                    batch_df.filter(is_run).select("object_key", "started_at"),
                    batch.run_id,
                )
            if upload_count:
                self._note_uploads(
                    batch_df.filter(~is_run).select(*self.waiting.schema.names),
                    batch.run_id,
                )

        events_df = uploads_df.select(*self.waiting.schema.names).unionByName(
            runs_df.select("object_key", "started_at"), allowMissingColumns=True
        )
        return start_stream(
            events_df.filter(is_watched(prefix)),
            process_batch,
            self._checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        """Read the uploads not yet matched to a run, including those still within the deadline."""
        return self.waiting.read()

    def overdue(self) -> DataFrame:
        """Return the pending uploads whose deadline has passed."""
        return self.read().filter(
            col("landed_at") + self.deadline < current_timestamp()
        )

    def _note_runs(self, runs_df: DataFrame, run_id: str) -> None:
        self.run_starts.append(
            runs_df.withColumn("day", to_utc_date("started_at").cast("string")), run_id
        )
        candidates_df = materialize(
            self.waiting.read(placed=True).join(runs_df, "object_key", "left_semi")
        )
        matched_df = candidates_df.join(
            find_missed_uploads(candidates_df, runs_df, self.deadline),
            list(ROW_LOCATION_COLUMNS),
            "left_anti",
        )
        self.waiting.remove(materialize(matched_df), run_id)

    def _note_uploads(self, uploads_df: DataFrame, run_id: str) -> None:
        days = explode(
            sequence(
                to_utc_date("landed_at"), to_utc_date(col("landed_at") + self.deadline)
            )
        )
        runs_df = self.run_starts.read_partitions_of(
            uploads_df.select(days.alias("day")).select(col("day").cast("string"))
        )
        self.waiting.append(
            find_missed_uploads(uploads_df, runs_df, self.deadline), run_id
        )
