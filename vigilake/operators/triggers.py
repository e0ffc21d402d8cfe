"""Determine which uploads need ingesting, based on notifications and the run log."""

import operator
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    concat,
    count,
    from_json,
    get,
    get_json_object,
    lit,
    max_by,
    md5,
    pmod,
    struct,
    unix_micros,
    when,
)

from vigilake.functions.projection import with_columns_no_inline
from vigilake.operators.skew import Series, partial_max, lookup
from vigilake.sources.deliveries import WATCHED_PREFIX, is_watched

START_INGEST = "start_ingest"
REFRESH_CATALOG = "refresh_catalog"
IGNORE = "ignore"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
RUNNING = "RUNNING"

# The `source` and `detail-type` of the two notification types that trigger an action.
UPLOAD_EVENT_TYPE = ("aws.s3", "Object Created")
JOB_STATE_EVENT_TYPE = ("aws.glue", "Glue Job State Change")

PICKUP_DEADLINE = timedelta(minutes=10)

# The fields of `detail` are kept as JSON strings, since they vary by notification type.
_GUARDED_EVENT_SCHEMA = "array<struct<seal: string, source: string, `detail-type`: string, detail: map<string, string>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Subscription:
    """The bucket, key prefix and job name that notifications must match."""

    bucket: str = "ae-raw-zone"
    prefix: str = WATCHED_PREFIX
    job_name: str = "ae-ingest"


def dispatch(
    events: DataFrame, subscription: Subscription = Subscription()
) -> DataFrame:
    """Deduplicate notifications and assign each an action and, for uploads, an input path."""
    deduplicated = events.groupBy("event_id", "event_time", "payload").agg(
        count("*").alias("deliveries")
    )
    # The JSON parser ignores anything after the first value. To detect trailing content, wrap the payload in an array
    # and accept it only if the second and last element holds its checksum, which the payload itself cannot contain.
    checksum = md5("payload")
    wrapped_payload = concat(
        lit("["), "payload", lit(',{"seal":"'), checksum, lit('"}]')
    )
    notifications = with_columns_no_inline(
        deduplicated,
        {
            "parsed": from_json(
                wrapped_payload, _GUARDED_EVENT_SCHEMA, _STRICT_JSON_OPTIONS
            )
        },
    )

    def get_field(path: str) -> Column:
        outer = path.split(".")[:2]
        inner = path.split(".")[2:]
        value = reduce(operator.getitem, outer, get("parsed", 0))
        return get_json_object(value, ".".join(["$", *inner])) if inner else value

    def is_event_type(source: str, detail_type: str) -> Column:
        return (get_field("source") == source) & (
            get_field("detail-type") == detail_type
        )

    key = get_field("detail.object.key")
    is_upload = (
        is_event_type(*UPLOAD_EVENT_TYPE)
        & (get_field("detail.bucket.name") == subscription.bucket)
        & key.startswith(subscription.prefix)
    )
    is_success = (
        is_event_type(*JOB_STATE_EVENT_TYPE)
        & (get_field("detail.jobName") == subscription.job_name)
        & (get_field("detail.state") == SUCCEEDED)
    )
    is_well_formed = (array_size("parsed") == 2) & (
        get("parsed", 1)["seal"] == checksum
    )
    action = when(is_well_formed & is_upload, START_INGEST).when(
        is_well_formed & is_success, REFRESH_CATALOG
    )
    object_key = when(col("action") == START_INGEST, key)
    return notifications.withColumn("action", action.otherwise(IGNORE)).select(
        "event_id",
        "event_time",
        "action",
        object_key.alias("object_key"),
        concat(lit(f"s3://{subscription.bucket}/"), object_key).alias("input_path"),
        "deliveries",
    )


def upload_version() -> Column:
    """Return the sort key for uploads with the same object key."""
    return struct("landed_at", "file_id")


def get_upload_notifications(
    events: DataFrame, subscription: Subscription = Subscription()
) -> DataFrame:
    """Return the event_id, object_key and `time` of each notification that triggers an ingest."""
    notifications = dispatch(events, subscription).filter(col("action") == START_INGEST)
    return notifications.select(
        "event_id", "object_key", col("event_time").alias("time")
    )


def join_uploads_as_of(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add the file_id of the latest upload, if any, for each row's object_key as of its `time`."""
    versions = uploads.select(
        "object_key", col("landed_at").alias("time"), upload_version().alias("upload")
    )
    timeline = versions.unionByName(
        events.select("object_key", "time", struct(*events.columns).alias("moment")),
        allowMissingColumns=True,
    )
    # Uploads have a null `moment`, so they sort before events with the same timestamp.
    series = Series.of(timeline, ["object_key"], ["time", "moment", "upload"]).before(
        current=partial_max(col("upload"))
    )
    return series.rows.filter(col("moment").isNotNull()).select(
        "moment.*", "current.file_id"
    )


def find_unfinished_uploads(
    uploads: DataFrame, runs: DataFrame, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Return each key's latest upload and its attempt count, unless a subsequent run succeeded or is still running."""
    latest_uploads = (
        uploads.filter(is_watched(prefix))
        .groupBy("object_key")
        .agg(F.max(upload_version()).alias("upload"))
        .select("object_key", "upload.*")
    )
    attempts = (
        lookup(runs, latest_uploads, ["object_key"], "inner")
        .filter(col("started_at") >= col("landed_at"))
        .groupBy("file_id")
        .agg(
            count("*").alias("attempts"),
            max_by("run_state", struct("started_at", "run_id")).alias("last_state"),
            bool_or(col("run_state").isin(SUCCEEDED, RUNNING)).alias("in_hand"),
        )
    )
    return (
        latest_uploads.join(attempts, "file_id", "left")
        .fillna({"attempts": 0, "in_hand": False})
        .filter(~col("in_hand"))
        .select("file_id", "object_key", "attempts", "last_state")
    )


def find_missed_uploads(
    uploads: DataFrame, runs: DataFrame, deadline: timedelta = PICKUP_DEADLINE
) -> DataFrame:
    """Find uploads with no run started for their key between the landing time and the deadline, inclusive.

    Time is bucketed into slots as long as the deadline. An upload's pickup window spans the end of one slot
    and the start of the next, so only the last run in the former and the first run in the latter matter.
    This avoids a many-to-many join for keys with many uploads and runs.
    """
    slot_micros = deadline // timedelta(microseconds=1)

    def floor_to_slot(micros: Column) -> Column:
        return micros - pmod(micros, slot_micros)

    started = unix_micros("started_at")
    landed = unix_micros("landed_at")
    runs_by_slot = runs.groupBy("object_key", floor_to_slot(started).alias("slot"))
    last_starts = runs_by_slot.agg(F.max(started).alias("last_start"))
    next_starts = runs_by_slot.agg(F.min(started).alias("next_start")).withColumn(
        "slot", col("slot") - slot_micros
    )

    join_keys = ["object_key", "slot"]
    joined = lookup(
        lookup(
            uploads.withColumn("slot", floor_to_slot(landed)), last_starts, join_keys
        ),
        next_starts,
        join_keys,
    )
    is_picked_up = (col("last_start") >= landed) | (
        col("next_start") <= landed + slot_micros
    )
    return joined.filter(~is_picked_up.eqNullSafe(True)).select(*uploads.columns)
