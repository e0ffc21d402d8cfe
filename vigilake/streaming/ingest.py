"""Ingest files as they arrive by polling the raw folder or consuming notifications."""

from pyspark.sql.streaming import StreamingQuery

from vigilake.plans.sweep import FolderSweep
from vigilake.plans.triggered import handle_notifications
from vigilake.sources.catalog import Catalog
from vigilake.sources.scratch import create_scratch_folder
from vigilake.sources.tables import stream_table
from vigilake.streaming.batches import start_stream


def watch_folder(
    raw_path: str,
    catalog: Catalog,
    checkpoint: str,
    interval: str | None = None,
    **options
) -> StreamingQuery:
    """Ingest each new or rewritten file exactly once into the catalog's zones. Options are passed to `FolderSweep`.

    Spark's file source skips previously seen paths and hidden files, so each trigger scans the folder instead.
    Progress is stored at `checkpoint` in the `FolderSweep` ledger, a table with one row per file version.
    """
    sweep = FolderSweep(raw_path, catalog.zones, checkpoint, catalog, **options)
    triggers = catalog.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start_stream(
        triggers,
        lambda _: sweep.run(),
        create_scratch_folder(catalog.spark, "triggers"),
        interval,
    )


def watch_notifications(
    events_path: str,
    storage_root: str,
    catalog: Catalog,
    checkpoint: str,
    interval: str | None = None,
    **options
) -> StreamingQuery:
    """Stream notifications from a folder of Parquet files and process them with `handle_notifications`.

    Processed events are tracked in a ledger, so no watermark limits how late a redelivery may arrive.
    """
    return start_stream(
        stream_table(catalog.spark, events_path, "trigger_events"),
        lambda batch: handle_notifications(
            batch.rows, storage_root, catalog, **options
        ),
        checkpoint,
        interval,
    )
