"""Record validation and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.functions.rules import report_not_in_future, standard_rules
from vigilake.operators import quality, validation
from vigilake.queries.sandbox import read_history
from vigilake.sources.tables import read_table


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's validation errors as a single message, or null if it is valid."""
    validated_df = validation.validate(
        read_table(spark, data_dir, "raw_adverse_events")
    )
    return validated_df.select("file_id", "line_no", "validation_error")


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and failed rule, with the invalid value, as feedback for the sender."""
    return validation.violations(read_table(spark, data_dir, "raw_adverse_events"))


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that fail each rule, and those that would pass without it."""
    return validation.count_rule_failures(
        read_table(spark, data_dir, "raw_adverse_events")
    )


def run_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and invalid records per input file."""
    return validation.counts_per_file(read_table(spark, data_dir, "raw_adverse_events"))


def recheck_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed records that fail the current rules or have a future report date."""
    rules = (*standard_rules(), report_not_in_future())
    return validation.failing(read_table(spark, data_dir, "processed_history"), rules)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: null, empty and whitespace counts, cardinality and maximum length."""
    return quality.field_profile(read_table(spark, data_dir, "raw_adverse_events"))


def study_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's monthly valid record rate and most frequent rejection reason."""
    return quality.build_study_scorecard(*read_history(spark, data_dir))


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily invalid record rate, flagging days above twice the rate of the previous four weeks."""
    return quality.compute_daily_alerts(
        read_table(spark, data_dir, "raw_adverse_events")
    )
