"""Event-driven ingestion, and backfills for runs that failed or never started.

Uploads are either objects stored at `<root>/<bucket>/<key>` or rows of a table containing the file contents.
Ledgers stored next to the zones track what has been handled, which makes each job idempotent.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    forall,
    lit,
    octet_length,
    split,
    when,
)

from vigilake.operators.triggers import (
    FAILED,
    REFRESH_CATALOG,
    START_INGEST,
    SUCCEEDED,
    Subscription,
    dispatch,
    find_unfinished_uploads,
    get_upload_notifications,
    join_uploads_as_of,
)
from vigilake.plans.ledger import Ledger
from vigilake.sources.catalog import Catalog
from vigilake.sources.deliveries import (
    EMPTY,
    USABLE,
    WATCHED_PREFIX,
    Deliveries,
    as_uploads,
    from_paths,
    from_uploads,
)
from vigilake.sources.folders import Folder
from vigilake.sources.raw_files import list_files
from vigilake.sources.scratch import materialize, measured, scratch_scope
from vigilake.sources.stored import generate_run_id
from vigilake.sources.zones import Zones

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = "status string, valid_records bigint, invalid_records bigint"
_EVENT_SCHEMA = f"event_id bigint, action string, object_key string, upload_id bigint, {_OUTCOME_SCHEMA}, listed_studies bigint"

# Keys that allow path traversal out of the bucket, or are not valid file system paths, resolve to no object.
_INVALID_KEY_PATTERN = r"(?:\A|/)\.\.(?:/|\z)|\x00"
_LONGEST_KEY_BYTES = 1024
_LONGEST_LOCAL_NAME_BYTES = 255


def get_event_ledger(zones: Zones) -> Ledger:
    """Return the event ledger, which has one entry per handled notification."""
    return Ledger(zones, (zones.audit / "handled_events").path, _EVENT_SCHEMA)


def handle_notifications(
    events: DataFrame,
    storage_root: str,
    catalog: Catalog,
    subscription: Subscription = Subscription(),
    **options,
) -> None:
    """Process notifications that are not yet in the event ledger, and record them there.

    Each upload notification ingests the referenced object; missing or unusable objects are reported without blocking
    the others. Job-success notifications then share one catalog refresh. `options` are passed to `validate_deliveries`.
    """
    ledger = get_event_ledger(catalog.zones)
    action = col("action")
    with scratch_scope():
        new_events, event_count, upload_count, success_count = measured(
            dispatch(events, subscription).join(
                ledger.settled(), "event_id", "left_anti"
            ),
            F.count("*"),
            count_if(action == START_INGEST),
            count_if(action == REFRESH_CATALOG),
        )
        if upload_count:
            bucket = (
                Folder(catalog.spark, storage_root) / subscription.bucket
            ).qualified()
            columns = {
                "path": _object_path(bucket),
                "file_id": col("event_id"),
                "landed_at": col("event_time"),
            }
            objects = new_events.filter(action == START_INGEST).withColumns(
                columns | _null_columns("upload_id", "listed_studies")
            )
            for batch in from_paths(objects):
                ledger.ingest(batch, **options)

        if success_count:
            catalog.refresh(options.get("approved_columns", ()))
        if event_count > upload_count:
            study_count = when(
                action == REFRESH_CATALOG,
                lit(catalog.studies().count() if success_count else None),
            )
            outcome = {
                "valid_records": lit(0),
                "invalid_records": lit(0),
                "listed_studies": study_count.cast("bigint"),
            }
            other_events = new_events.filter(action != START_INGEST).withColumns(
                outcome
            )
            ledger.table.append(other_events.to(ledger.table.schema), generate_run_id())


def ingest_notified(
    events: DataFrame,
    uploads: DataFrame,
    catalog: Catalog,
    subscription: Subscription = Subscription(),
    **options,
) -> DataFrame:
    """Ingest the row of `uploads` matching each new notification, and refresh the catalog if any succeeded.

    All files are processed in one Spark job but succeed or fail independently. Returns the matched file_id,
    run_state and per-zone record counts for each notification, including those handled by earlier runs.
    """
    ledger = get_event_ledger(catalog.zones)
    notifications = materialize(get_upload_notifications(events, subscription))
    with scratch_scope():
        matched = join_uploads_as_of(
            notifications.join(ledger.settled(), "event_id", "left_anti"), uploads
        )
        # Key deliveries by event_id, because two notifications for the same upload ingest it twice.
        columns = {
            "upload_id": col("file_id"),
            "file_id": col("event_id"),
            "action": lit(START_INGEST),
        }
        batches, count = _load_deliveries(
            matched.withColumns(columns | _null_columns("listed_studies")), uploads
        )
        failed_count = sum(
            ledger.ingest(batch, **options).rejected_files for batch in batches
        )
    log.info(
        "%d notified ingests succeeded and %d failed",
        count - failed_count,
        failed_count,
    )
    if count > failed_count:
        catalog.refresh(options.get("approved_columns", ()))

    run_state = (
        when(col("status").isin(USABLE, EMPTY), SUCCEEDED)
        .otherwise(FAILED)
        .alias("run_state")
    )
    handled = (
        ledger.table.read()
        .join(notifications, "event_id", "left_semi")
        .withColumnRenamed("upload_id", "file_id")
    )
    return handled.select(
        "event_id", "file_id", run_state, "valid_records", "invalid_records"
    )


def rerun_unfinished(
    uploads: DataFrame,
    runs: DataFrame,
    zones: Zones,
    prefix: str = WATCHED_PREFIX,
    **options,
) -> DataFrame:
    """Ingest each upload that the run log shows as unfinished, exactly once.

    `uploads` is a table of uploads or the output of `list_stored_objects`. Returns the unfinished uploads with their
    previous attempts, status and per-zone record counts. Those that still fail are reported like any bad-header file.
    """
    ledger = Ledger(
        zones, (zones.audit / "reruns").path, f"file_id bigint, {_OUTCOME_SCHEMA}"
    )
    unfinished = materialize(find_unfinished_uploads(uploads, runs, prefix))
    with scratch_scope():
        pending = unfinished.join(ledger.settled(), "file_id", "left_anti").withColumn(
            "upload_id", col("file_id")
        )
        batches, _ = _load_deliveries(pending, uploads)
        for batch in batches:
            ledger.ingest(batch, **options)
    return unfinished.join(ledger.table.read(), "file_id")


def list_stored_objects(
    spark: SparkSession, storage_root: str, subscription: Subscription = Subscription()
) -> DataFrame:
    """List the objects in the subscribed bucket as uploads, with file_id, object_key, landed_at and path columns."""
    bucket = Folder(spark, storage_root) / subscription.bucket
    return materialize(
        as_uploads(list_files(spark, bucket.literal()), bucket.qualified())
    )


def _load_deliveries(
    requests: DataFrame, uploads: DataFrame
) -> tuple[list[Deliveries], int]:
    """Load uploads by `upload_id` in one range-filtered scan, and return the batches and the request count."""
    requests, count, min_id, max_id = measured(
        requests, F.count("*"), F.min("upload_id"), F.max("upload_id")
    )
    if not count:
        return [], 0
    source_col = "content" if "content" in uploads.columns else "path"
    in_range = uploads.filter(col("file_id").between(min_id, max_id))
    files = requests.join(
        in_range.select(col("file_id").alias("upload_id"), "landed_at", source_col),
        "upload_id",
    )
    files = files.unionByName(
        requests.filter(col("upload_id").isNull()), allowMissingColumns=True
    )
    return (
        [from_uploads(materialize(files), prefix="")]
        if source_col == "content"
        else from_paths(files)
    ), count


def _object_path(bucket: str) -> Column:
    key = col("object_key")
    max_segment_bytes = (
        _LONGEST_LOCAL_NAME_BYTES if bucket.startswith("file:") else _LONGEST_KEY_BYTES
    )
    segments_fit = forall(
        split(key, "/"), lambda segment: octet_length(segment) <= max_segment_bytes
    )
    is_valid_key = (
        ~key.rlike(_INVALID_KEY_PATTERN)
        & segments_fit
        & (octet_length(key) <= _LONGEST_KEY_BYTES)
    )
    return when(is_valid_key, concat(lit(f"{bucket}/"), key))


def _null_columns(*names: str) -> dict[str, Column]:
    return dict.fromkeys(names, lit(None).cast("bigint"))
