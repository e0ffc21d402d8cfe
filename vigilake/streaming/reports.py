"""Streaming reports that update as records arrive. Late records are always counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from vigilake.functions.rules import Rules, is_valid
from vigilake.operators.reports import ratio_per_minute
from vigilake.plans.incremental import FIRST_LOAD
from vigilake.sources.stored import StoredTable
from vigilake.streaming.batches import MicroBatch, UpsertTable, start_stream


class StreamingQualityRatio:
    """Track valid and invalid record counts for each minute of `landed_at`.

    There is no watermark, as it would drop late records. The state is three counts per minute,
    regardless of the number of records.
    """

    SCHEMA = "run_window timestamp, valid_records bigint, invalid_records bigint, total_records bigint, valid_pct double"

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark, f"{path}/table", self.SCHEMA, keys=["run_window"]
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self,
        records: DataFrame,
        interval: str | None = None,
        rules: Rules | None = None,
    ) -> StreamingQuery:
        """Start or resume counting a stream of records."""

        def process_batch(batch: MicroBatch) -> None:
            self.table.update(batch, batch.rows)

        ratios_df = ratio_per_minute(records, "landed_at", is_valid(rules))
        return start_stream(
            ratios_df, process_batch, self._checkpoint, interval, state_partitions=4
        )

    def read(self) -> DataFrame:
        """Return one row for each minute with records."""
        return self.table.read()


class StreamingSeverityCounts:
    """Track accepted event counts by study and severity. All state is held in the stored table."""

    SCHEMA = (
        "study_id string, severity string, event_count bigint, last_ingested timestamp"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, f"{path}/table", self.SCHEMA)
        self._checkpoint = f"{path}/checkpoint"

    def load(self, processed: DataFrame) -> None:
        """Backfill counts from records accepted before the stream started. Subsequent calls have no effect."""
        self._add(processed, "ingestion_timestamp", FIRST_LOAD)

    def follow(
        self,
        records: DataFrame,
        interval: str | None = None,
        rules: Rules | None = None,
    ) -> StreamingQuery:
        """Start or resume counting the valid records in a stream."""

        def process_batch(batch: MicroBatch) -> None:
            self._add(batch.rows, "landed_at", batch.run_id)

        valid_df = records.filter(is_valid(rules)).select(
            "study_id", "severity", "landed_at"
        )
        return start_stream(valid_df, process_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Return one row for each study and severity."""
        return self.table.read()

    def _add(self, records: DataFrame, timestamp_col: str, run_id: str) -> None:
        counts_df = (
            self.read()
            .union(records.select("study_id", "severity", lit(1), timestamp_col))
            .groupBy("study_id", "severity")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.max("last_ingested").alias("last_ingested"),
            )
        )
        self.table.replace(counts_df, run_id)
