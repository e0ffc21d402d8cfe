"""Shared helpers for starting streaming queries and storing their results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from vigilake.operators.skew import group_by_hash_first
from vigilake.session import overriding, tuned
from vigilake.sources.scratch import scratch_scope
from vigilake.sources.stored import StoredTable, generate_run_id


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. A replay has the same `run_id`, so writes to stored tables are idempotent."""

    rows: DataFrame
    number: int
    run_id: str


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], object],
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `batch_handler`, resuming from `checkpoint`.

    With a trigger `interval` such as "1 minute", the query runs in the background until it is stopped.
    Without one, the call processes all available data and then returns, which suits scheduled jobs.

    Streaming aggregations must set `state_partitions`; they run in update mode and emit only changed rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint never reuses an old run id.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.trigger(**trigger)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    # Each state store partition writes a file in every batch, and AQE cannot coalesce these partitions.
    state_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with tuned(stream_df.sparkSession):
        with overriding(stream_df.sparkSession, state_settings):
            query = writer.start(outputMode="update" if state_partitions else "append")
        if not interval:
            query.awaitTermination()
    return query


class UpsertTable:
    """Stores the result of an update-mode aggregation, with one row per key.

    Each batch appends only its changed rows, so the write cost does not grow with the table.
    Reads deduplicate to the latest row per key (merge-on-read).
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._changes = StoredTable(spark, path, f"{schema}, batch_no bigint")
        self._keys = keys

    def update(self, batch: MicroBatch, updates_df: DataFrame) -> None:
        """Upsert a batch's new and changed rows."""
        if self._changes.appended_by(batch.run_id) is None:
            self._changes.append(
                updates_df.withColumn("batch_no", lit(batch.number).cast("long")),
                batch.run_id,
            )
        else:
            # An aggregation commits its state only when its output is consumed, so even a replay must consume it.
            batch.rows.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest().drop("batch_no")

    def consolidate(self) -> None:
        """Compact the table by dropping superseded rows, making reads cheaper. Call only while the stream is stopped."""
        self._changes.replace(self._latest(), generate_run_id())

    def _latest(self) -> DataFrame:
        changes_df = self._changes.read()
        latest = max_by(struct(*changes_df.columns), "batch_no").alias("latest")
        return (
            group_by_hash_first(changes_df, *self._keys).agg(latest).select("latest.*")
        )
