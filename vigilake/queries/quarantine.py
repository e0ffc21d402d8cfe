"""Queries for reviewing, correcting and releasing quarantined records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigilake.operators import corrections, quarantine, timeliness
from vigilake.operators.estimates import estimate_frequent_errors
from vigilake.operators.reconciliation import count_before_and_after
from vigilake.operators.resubmissions import find_resubmissions
from vigilake.plans.release import release_corrected
from vigilake.plans.worklists import export_worklists
from vigilake.queries.sandbox import read_history, create_zones_with_history
from vigilake.schema import PROCESSED_COLUMNS
from vigilake.sources.scratch import create_scratch_folder
from vigilake.sources.tables import read_table


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records with corrections applied, and the zone each would be routed to."""
    return corrections.reprocess(
        _read_quarantine(spark, data_dir), _read_corrections(spark, data_dir)
    )


def release_corrected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined records that are valid after correction, and reconcile both zones by study."""
    zones = create_zones_with_history(spark, data_dir)
    release = partial(release_corrected, zones, _read_corrections(spark, data_dir))
    return count_before_and_after(["zone", "study_id"], zones.read, release)


def export_correction_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each study's uncorrected quarantined records as a CSV worklist, and read all worklists back."""
    path = create_scratch_folder(spark, "worklists")
    return export_worklists(
        _read_quarantine(spark, data_dir), _read_corrections(spark, data_dir), path
    )


def correction_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail for inspections, with each correction's old value, new value and effective period."""
    return corrections.build_audit_trail(
        _read_corrections(spark, data_dir), _read_quarantine(spark, data_dir)
    )


def quarantine_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and age of each study's quarantined records still awaiting a first correction."""
    return corrections.compute_backlog_aging(
        _read_quarantine(spark, data_dir), _read_corrections(spark, data_dir)
    )


def correction_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days to first correction for each study's corrected records."""
    return timeliness.compute_correction_turnaround(
        _read_quarantine(spark, data_dir), _read_corrections(spark, data_dir)
    )


def repair_quarantine_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired versions of quarantined records whose format errors can be fixed automatically."""
    return quarantine.repair_formats(_read_quarantine(spark, data_dir)).select(
        *PROCESSED_COLUMNS
    )


def match_resubmitted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarantined records resubmitted with one field changed; releasing them would create duplicates."""
    return find_resubmissions(
        _read_quarantine(spark, data_dir),
        read_table(spark, data_dir, "processed_history"),
    )


def high_severity_in_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each study's high-severity events that are quarantined and so missing from reports."""
    return quarantine.count_quarantined_high_severity(*read_history(spark, data_dir))


def bad_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of malformed values, such as `99/99/9999`, with each one's most frequent example."""
    return quarantine.profile_invalid_formats(_read_quarantine(spark, data_dir))


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent error messages with a sketch, for when high cardinality makes exact counts costly."""
    return estimate_frequent_errors(_read_quarantine(spark, data_dir))


def sample_quarantine_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample for manual audit: 2% of each study's records, with a minimum of five."""
    return quarantine.sample_for_review(_read_quarantine(spark, data_dir))


def _read_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quarantine_history")


def _read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quarantine_corrections")
