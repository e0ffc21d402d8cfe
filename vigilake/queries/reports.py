"""Standard reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.operators import reports
from vigilake.plans.publishing import ReportBook, register_typed_view, count_result_rows
from vigilake.queries.sandbox import read_history, create_zones_with_processed_history
from vigilake.sources.scratch import create_scratch_folder
from vigilake.sources.tables import read_table


def newest_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently ingested valid records, to spot-check the latest runs."""
    return reports.newest_records(read_table(spark, data_dir, "processed_history"))


def events_by_study_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed events by study and severity."""
    return reports.counts_by_study_severity(
        read_table(spark, data_dir, "processed_history")
    )


def high_severity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all severe or life-threatening events, with the days from onset to report."""
    return reports.high_severity(read_table(spark, data_dir, "processed_history"))


def life_threatening_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all life-threatening events, ordered by ascending onset date."""
    return reports.life_threatening(read_table(spark, data_dir, "processed_history"))


def study_partition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each study's record count, onset range and ingestion range to verify partitioning."""
    return reports.partition_check(read_table(spark, data_dir, "processed_history"))


def quarantine_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recently quarantined records with their validation errors."""
    return reports.newest_quarantined(read_table(spark, data_dir, "quarantine_history"))


def quarantine_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by error message."""
    return reports.error_summary(read_table(spark, data_dir, "quarantine_history"))


def quality_ratio_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the valid record rate per ingestion minute, to detect bad deliveries."""
    return reports.quality_ratio(*read_history(spark, data_dir))


def publish_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven saved reports by name, write their results, and count the rows written."""
    saved_reports = ReportBook(*read_history(spark, data_dir))
    return count_result_rows(
        saved_reports.publish(create_scratch_folder(spark, "results"))
    )


def study_extract(
    spark: SparkSession, data_dir: str, study_id: str = "TRL-KV204"
) -> DataFrame:
    """Write the history partitioned by study, and read one study's records using partition pruning."""
    return reports.one_study(
        create_zones_with_processed_history(spark, data_dir).processed.read(), study_id
    )


def typed_date_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view of processed records with date strings converted to dates."""
    return register_typed_view(read_table(spark, data_dir, "processed_history"))
