"""Upserts, deduplication and conflict detection for cases and their follow-up reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from vigilake.functions.severity import severity_name, severity_rank
from vigilake.operators.sieve import KeyPrefilter, split_duplicate_candidates
from vigilake.operators.skew import group_by_hash_first
from vigilake.schema import CASE_KEY, PROCESSED_COLUMNS, SEVERITIES

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def merge_versions(current: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert `reports` into `current`, returning the latest version of each case and its `merge_action`.

    Versions are ranked by latest report_date, then latest ingestion_timestamp, then highest severity.
    """
    versions = _build_versions(current, stored=True).union(
        _build_versions(reports, stored=False)
    )
    # Most cases have a single version and can skip the sort and shuffle.
    duplicate_candidates, unique_rows = split_duplicate_candidates(versions, CASE_KEY)
    single_versions = unique_rows.select(
        *CASE_KEY, col("version").alias("latest"), col("version.stored").alias("known")
    )
    action = (
        when(~col("known"), INSERTED)
        .when(col("latest.stored"), UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        group_by_hash_first(duplicate_candidates, *CASE_KEY)
        .agg(F.max("version").alias("latest"), bool_or("version.stored").alias("known"))
        .select(single_versions.columns)
        .union(single_versions)
        .select(*CASE_KEY, "latest.*", action.alias("merge_action"))
        .select(*PROCESSED_COLUMNS, "merge_action")
    )


def get_current_versions(
    versions: DataFrame, revised_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest row of each case with all its columns, using the same ordering as `merge_versions`.

    If given, `revised_keys` must include every case with multiple rows. The other cases then skip the shuffle.
    """
    if revised_keys is not None:
        duplicate_candidates, unique_rows = KeyPrefilter(
            revised_keys, CASE_KEY, revised_keys.count()
        ).split(versions)
        return get_current_versions(duplicate_candidates).union(unique_rows)

    extra_cols = [name for name in versions.columns if name not in PROCESSED_COLUMNS]
    latest = group_by_hash_first(versions, *CASE_KEY).agg(
        F.max(struct(*_version_order(), *extra_cols)).alias("latest")
    )
    return latest.select(*CASE_KEY, "latest.*").select(versions.columns)


def conflicting_severities(processed: DataFrame) -> DataFrame:
    """Find cases with different valid severities on the same report date, which date ordering cannot resolve."""
    return (
        processed.filter(col("severity").isin(*SEVERITIES))
        .withColumn("rank", severity_rank())
        .groupBy(*CASE_KEY, "report_date")
        .agg(
            F.min("rank").alias("mildest"),
            F.max("rank").alias("worst"),
            count("*").alias("reports"),
        )
        .filter(col("mildest") < col("worst"))
        .select(
            *CASE_KEY,
            "report_date",
            severity_name(col("mildest")).alias("mildest_severity"),
            severity_name(col("worst")).alias("worst_severity"),
            "reports",
        )
    )


def _build_versions(records: DataFrame, stored: bool) -> DataFrame:
    """Build a sortable `version` struct per record. A stored version ranks above an identical incoming report."""
    return records.select(
        *CASE_KEY,
        struct(*_version_order(), lit(stored).alias("stored")).alias("version"),
    )


def _version_order() -> tuple:
    return (
        "report_date",
        "ingestion_timestamp",
        severity_rank().alias("rank"),
        "severity",
    )
