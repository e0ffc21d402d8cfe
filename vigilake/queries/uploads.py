"""Queries for uploaded files, their trigger events and their ingestion runs."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.operators import file_audits, monitoring
from vigilake.operators.triggers import dispatch
from vigilake.plans.triggered import ingest_notified, rerun_unfinished
from vigilake.queries.sandbox import create_empty_zones, create_sandbox_catalog
from vigilake.sources.deliveries import from_uploads
from vigilake.sources.tables import read_table


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status that ingestion would assign each upload, with any missing or duplicate header columns."""
    return file_audits.check_headers(
        from_uploads(read_table(spark, data_dir, "raw_files"))
    )


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct header layout with its first and last upload, to track schema drift."""
    return file_audits.summarize_header_layouts(
        from_uploads(read_table(spark, data_dir, "raw_files"))
    )


def csv_line_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines and values that parsing skips, pads or truncates in each usable upload."""
    return file_audits.audit_line_losses(
        from_uploads(read_table(spark, data_dir, "raw_files"))
    )


def withheld_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extra columns dropped during ingestion and how often they are populated."""
    return file_audits.audit_withheld_columns(
        from_uploads(read_table(spark, data_dir, "raw_files"))
    )


def dispatch_trigger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each trigger event to an action: ingestion, catalog refresh or no-op."""
    actions_df = dispatch(read_table(spark, data_dir, "trigger_events"))
    return actions_df.select("event_id", "action", "input_path", "deliveries")


def ingest_notified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the file referenced by each upload notification, and return each ingestion outcome."""
    events_df = read_table(spark, data_dir, "trigger_events")
    uploads_df = read_table(spark, data_dir, "raw_files")
    return ingest_notified(
        events_df, uploads_df, create_sandbox_catalog(create_empty_zones(spark))
    )


def rerun_unfinished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads that have no completed run, and return the result for each."""
    uploads_df = read_table(spark, data_dir, "raw_files")
    runs_df = read_table(spark, data_dir, "job_runs")
    return rerun_unfinished(uploads_df, runs_df, create_empty_zones(spark)).drop(
        "status"
    )


def trace_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each upload's progress, to distinguish lost notifications from runs that never started or failed."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("raw_files", "trigger_events", "job_runs")
    )
    return monitoring.track_upload_progress(*tables)


def ingest_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily ingestion runs by outcome, with their durations."""
    return monitoring.summarize_run_health(read_table(spark, data_dir, "job_runs"))
