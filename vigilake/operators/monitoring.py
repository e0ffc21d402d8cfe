"""Monitor ingestion run health and upload progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, unix_micros, when

from vigilake.functions.dates import to_utc_date
from vigilake.functions.numbers import percentage
from vigilake.operators.triggers import (
    RUNNING,
    SUCCEEDED,
    Subscription,
    get_upload_notifications,
    join_uploads_as_of,
)
from vigilake.sources.deliveries import is_watched


def summarize_run_health(runs: DataFrame) -> DataFrame:
    """Summarize run outcomes, and the duration of finished runs in seconds, by UTC start date.

    Timed-out and stopped runs count as failed. `success_pct` excludes runs still in progress.
    """
    state = col("run_state")
    succeeded = count_if(state == SUCCEEDED)
    failed = count_if(~state.isin(SUCCEEDED, RUNNING))
    duration_micros = unix_micros("ended_at") - unix_micros("started_at")
    return runs.groupBy(to_utc_date("started_at").alias("run_day")).agg(
        count("*").alias("runs"),
        succeeded.alias("succeeded"),
        failed.alias("failed"),
        count_if(state == RUNNING).alias("running"),
        percentage(succeeded, succeeded + failed).alias("success_pct"),
        (avg(duration_micros) / 1e6).alias("mean_seconds"),
        (F.max(duration_micros) / 1e6).alias("max_seconds"),
    )


def track_upload_progress(
    uploads: DataFrame,
    events: DataFrame,
    runs: DataFrame,
    subscription: Subscription = Subscription(),
) -> DataFrame:
    """Return each watched upload with its notification and run counts and the furthest `stage` it has reached.

    An as-of join attributes each notification or run to the upload that was current for its object key.
    """
    watched_uploads = uploads.filter(is_watched(subscription.prefix)).select(
        "file_id", "object_key", "landed_at"
    )
    pipeline_events = get_upload_notifications(events, subscription).unionByName(
        runs.withColumnRenamed("started_at", "time"), allowMissingColumns=True
    )
    state = col("run_state")
    progress = (
        join_uploads_as_of(pipeline_events, watched_uploads)
        .groupBy("file_id")
        .agg(
            count("event_id").alias("notifications"),
            count("run_id").alias("runs"),
            F.min(when(state == SUCCEEDED, col("ended_at"))).alias("ingested_at"),
            when(bool_or(state == SUCCEEDED), "ingested")
            .when(bool_or(state == RUNNING), "running")
            .when(count("run_id") > 0, "failed")
            .otherwise("notified")
            .alias("stage"),
        )
    )
    return watched_uploads.join(progress, "file_id", "left").fillna(
        {"notifications": 0, "runs": 0, "stage": "landed"}
    )
