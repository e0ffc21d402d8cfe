"""Track the resolution status of quarantined records as corrections arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from vigilake.functions.rules import Rules
from vigilake.operators.corrections import (
    filter_applicable_corrections,
    get_resolution_status,
    get_latest_corrections,
)
from vigilake.operators.sieve import KeyPrefilter
from vigilake.operators.skew import lookup
from vigilake.schema import FIELDS, RECORD_DDL
from vigilake.sources.scratch import measured
from vigilake.sources.tables import TABLE_SCHEMAS, stream_table
from vigilake.sources.zones import Zones
from vigilake.streaming.batches import MicroBatch, UpsertTable, start_stream
from vigilake.streaming.memory import RecordStateStore


class CorrectionStatus:
    """Track whether the corrections received so far resolve each quarantined record.

    A later correction can reopen a resolved record. Corrections may be superseded or redelivered after
    any delay, and may even arrive before their record, so state can never be evicted. Corrections and
    records are persisted in tables rather than in the executors' state stores, and each micro-batch
    recomputes only the affected records.
    """

    SCHEMA = f"{RECORD_DDL}, corrections bigint, last_corrected_at timestamp, remaining_error string, status string"

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, f"{path}/table", self.SCHEMA, keys=FIELDS)
        self.received = RecordStateStore(
            spark, f"{path}/received", TABLE_SCHEMAS["quarantine_corrections"]
        )
        self.quarantined = RecordStateStore(spark, f"{path}/quarantined", RECORD_DDL)
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self,
        corrections: DataFrame,
        quarantine: DataFrame,
        interval: str | None = None,
        rules: Rules | None = None,
    ) -> StreamingQuery:
        """Start or resume applying a stream of corrections to a stream of quarantined records.

        Use `stream_quarantine` to create the `quarantine` stream from the quarantine zone.
        """

        def process_batch(batch: MicroBatch) -> None:
            is_correction = col("field_name").isNotNull()
            batch_df, row_count, correction_count = measured(
                batch.rows, count("*"), count_if(is_correction)
            )
            if correction_count:
                self.received.add(batch_df.filter(is_correction), batch.run_id)
            if row_count > correction_count:
                self.quarantined.add(
                    batch_df.filter(~is_correction).select(*FIELDS).distinct(),
                    batch.run_id,
                )
            # The prefilter's few false positives retain all their corrections, so their status is unchanged.
            prefilter = KeyPrefilter(batch_df, FIELDS, row_count)
            received_df = prefilter.sift(self.received.near(batch_df)).distinct()
            quarantined_df = prefilter.sift(self.quarantined.near(batch_df)).distinct()
            self.table.update(
                batch,
                get_resolution_status(
                    lookup(
                        get_latest_corrections(received_df),
                        quarantined_df,
                        FIELDS,
                        "inner",
                    ),
                    rules,
                ),
            )

        combined_df = filter_applicable_corrections(corrections).unionByName(
            quarantine.select(*FIELDS), allowMissingColumns=True
        )
        return start_stream(combined_df, process_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Return one row for each quarantined record that has a correction."""
        return self.table.read()


def stream_quarantine(zones: Zones) -> DataFrame:
    """Stream existing and new records from the quarantine zone. The stream may contain duplicates."""
    zones.quarantine.root.create()
    # Missing files are safe to ignore: if a release removes an unread file, its replacement has the remaining rows.
    return stream_table(
        zones.spark,
        zones.quarantine.root.literal(),
        "quarantine_history",
        ignoreMissingFiles=True,
    )
