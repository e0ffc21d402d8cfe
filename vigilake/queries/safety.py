"""Safety summary and signal detection queries over processed records."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.operators import estimates, safety, signals, timeliness
from vigilake.operators.terms import find_frequent_term_sets
from vigilake.sources.tables import read_table


def severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and affected subjects by study, severity and onset month, with all subtotals."""
    return safety.build_severity_rollup(_read_processed(spark, data_dir))


def subjects_by_worst_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects per study and event, broken down by each subject's worst severity."""
    return safety.count_subjects_by_worst_severity(_read_processed(spark, data_dir))


def top_events_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's ten most frequent event terms, with their share and high-severity count."""
    return safety.get_top_events(_read_processed(spark, data_dir))


def reporting_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of days from onset to report by study and severity, to find slow reporters."""
    return timeliness.compute_lag_percentiles(_read_processed(spark, data_dir))


def reporting_deadline_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's cases reported on time: within 7 days if life-threatening, 15 if severe."""
    return timeliness.compute_deadline_compliance(_read_processed(spark, data_dir))


def monthly_data_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end snapshots of each study's event and subject counts, to reconcile earlier reports."""
    return safety.build_monthly_snapshots(_read_processed(spark, data_dir))


def subject_safety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subject with the event count, time span and most severe event."""
    return safety.build_subject_profiles(_read_processed(spark, data_dir))


def severity_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports where the severity of a subject's event increased since the previous report."""
    return safety.find_escalations(_read_processed(spark, data_dir))


def disproportionate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's reporting ratio per term against all other studies, to screen for safety signals."""
    return signals.compute_reporting_ratios(_read_processed(spark, data_dir))


def rising_event_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's reporting rate per term in the last 90 days with its historical baseline."""
    return signals.find_rising_terms(_read_processed(spark, data_dir))


def frequent_event_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of event terms that co-occur in many subjects, which may indicate a syndrome."""
    return find_frequent_term_sets(_read_processed(spark, data_dir))


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subject counts by study and month, by study, and overall."""
    return estimates.estimate_distinct_subjects(_read_processed(spark, data_dir))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting lag percentiles by severity and month, for low-cost trend monitoring."""
    return estimates.estimate_lag_percentiles(_read_processed(spark, data_dir))


def _read_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_history")
