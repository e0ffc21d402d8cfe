"""Data cleansing queries for issues that pass validation: duplicates, spelling variants and PII."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.operators import duplicates, privacy
from vigilake.operators.cases import conflicting_severities
from vigilake.operators.quality import find_study_id_variants
from vigilake.operators.terms import map_preferred_spellings
from vigilake.sources.tables import read_table


def find_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates in the processed zone, which inflate event counts."""
    return duplicates.find_exact_duplicates(
        read_table(spark, data_dir, "processed_history")
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose records exactly match an earlier file, and pair each with the original."""
    return duplicates.find_duplicate_files(
        read_table(spark, data_dir, "raw_adverse_events")
    )


def cluster_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each subject's likely duplicate reports of the same case into numbered clusters."""
    return duplicates.cluster_reports(read_table(spark, data_dir, "processed_history"))


def cluster_event_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event term variant to its preferred spelling so that typos do not split its counts."""
    return map_preferred_spellings(read_table(spark, data_dir, "processed_history"))


def find_conflicting_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases with conflicting severities on the same report date, which only the sender can resolve."""
    return conflicting_severities(read_table(spark, data_dir, "processed_history"))


def find_lookalike_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely variants of the same study ID, and pair each with the most frequent variant."""
    return find_study_id_variants(read_table(spark, data_dir, "processed_history"))


def mask_contact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw event texts containing email addresses, phone numbers or birth dates, with those values masked."""
    masked_df = privacy.mask_contacts(read_table(spark, data_dir, "raw_adverse_events"))
    return masked_df.select(
        "file_id", "line_no", "masked_event", "emails", "phones", "birth_dates"
    )


def find_names_in_event_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed records that violate the privacy policy by naming a person, with the detected names."""
    return privacy.find_person_names(read_table(spark, data_dir, "processed_history"))
