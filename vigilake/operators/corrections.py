"""Apply and audit data managers' corrections to quarantined records.

Records have no primary key, so corrections are matched on all six original values using null-safe equality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
)

from vigilake.functions.dates import days_between, to_utc_date
from vigilake.functions.projection import with_columns_no_inline
from vigilake.functions.rules import Rules
from vigilake.operators.skew import (
    Series,
    group_by_hash_first,
    partial_max,
    lookup,
    partial_min,
)
from vigilake.operators.validation import validate, zone_name
from vigilake.schema import FIELDS


def filter_applicable_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that target one of the six fields."""
    return corrections.filter(col("field_name").isin(*FIELDS))


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Aggregate corrections into one row per corrected record.

    `fixes` holds the latest correction for each field, with ties broken by the highest correction_id.
    """
    correction = struct("corrected_at", "correction_id", "new_value")
    latest_per_field = (
        F.max(when(col("field_name") == name, correction)).alias(name)
        for name in FIELDS
    )
    return (
        group_by_hash_first(filter_applicable_corrections(corrections), *FIELDS)
        .agg(
            struct(*latest_per_field).alias("fixes"),
            count("*").alias("corrections"),
            F.max("corrected_at").alias("last_corrected_at"),
        )
        .drop("_order")
    )


def apply_corrections(
    quarantine: DataFrame, corrections: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Correct and revalidate each quarantined row that has a correction; `original` holds the uncorrected row."""
    matched_rows = lookup(
        quarantine, get_latest_corrections(corrections), FIELDS, "inner"
    )
    return _correct_and_validate(
        matched_rows.withColumn("original", struct(*quarantine.columns)), rules
    )


def reprocess(
    quarantine: DataFrame, corrections: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Return corrected rows with their target zone, using the last correction time as the ingestion timestamp."""
    fields_corrected = sum(
        col("fixes")[name].isNotNull().cast("int") for name in FIELDS
    )
    return apply_corrections(quarantine, corrections, rules).select(
        zone_name().alias("zone"),
        *FIELDS,
        fields_corrected.alias("fields_corrected"),
        "validation_error",
        col("last_corrected_at").alias("ingestion_timestamp"),
    )


def get_resolution_status(
    latest_corrections: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Report whether the output of `get_latest_corrections` resolves each record, keyed by its original values."""
    corrected = _correct_and_validate(
        latest_corrections.withColumn("original", struct(*FIELDS)), rules
    )
    return corrected.select(
        "original.*",
        "corrections",
        "last_corrected_at",
        col("validation_error").alias("remaining_error"),
        when(col("validation_error").isNull(), "resolved")
        .otherwise("open")
        .alias("status"),
    )


def find_uncorrected_records(
    quarantine: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return distinct quarantined records that have no correction, with their `copies` count and latest error."""
    latest_error = F.min(
        struct(-unix_micros("ingestion_timestamp"), "validation_error")
    )["validation_error"]
    grouped = group_by_hash_first(quarantine, *FIELDS)
    records = grouped.agg(
        count("*").alias("copies"), latest_error.alias("validation_error")
    )
    return lookup(
        records.drop("_order"),
        corrections.select(*FIELDS).distinct(),
        FIELDS,
        "left_anti",
    )


def build_audit_trail(corrections: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return each correction with the value it replaced, its validity period and its quarantine match count."""
    order_cols = ["corrected_at", "correction_id"]
    changes = (
        Series.of(
            filter_applicable_corrections(corrections).distinct(),
            [*FIELDS, "field_name"],
            order_cols,
        )
        .before(previous=partial_max(struct(*order_cols, "new_value")))
        .after(valid_to=partial_min(col("corrected_at")))
        .rows
    )
    original_value = coalesce(
        *(when(col("field_name") == name, col(name)) for name in FIELDS)
    )
    match_counts = quarantine.groupBy(*FIELDS).agg(count("*").alias("matched_rows"))
    return lookup(changes, match_counts, FIELDS).select(
        "correction_id",
        "field_name",
        when(col("previous").isNull(), original_value)
        .otherwise(col("previous.new_value"))
        .alias("old_value"),
        "new_value",
        col("corrected_at").alias("valid_from"),
        "valid_to",
        coalesce("matched_rows", lit(0)).alias("matched_rows"),
    )


def compute_backlog_aging(quarantine: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count each study's quarantined rows that were uncorrected as of the latest run, bucketed by age in days."""
    cutoff = quarantine.select(F.max("ingestion_timestamp")).scalar()
    corrected_keys = corrections.filter(col("corrected_at") <= cutoff).select(
        *FIELDS, lit(True).alias("touched")
    )
    age_days = days_between(to_utc_date("ingestion_timestamp"), to_utc_date(cutoff))
    rows = lookup(quarantine, corrected_keys.distinct(), FIELDS).select(
        "study_id", when(col("touched").isNull(), age_days).alias("open_days")
    )
    open_days = col("open_days")
    return rows.groupBy("study_id").agg(
        count("*").alias("quarantined_rows"),
        count_if(open_days <= 30).alias("open_to_30"),
        count_if(open_days.between(31, 90)).alias("open_31_to_90"),
        count_if(open_days > 90).alias("open_over_90"),
        F.max(open_days).alias("oldest_open_days"),
    )


def _correct_and_validate(records: DataFrame, rules: Rules | None) -> DataFrame:
    def corrected_value(name: str) -> Column:
        # A correction can set a field to null, so null-check the struct rather than its new_value.
        correction = col("fixes")[name]
        return when(correction.isNull(), col(name)).otherwise(correction["new_value"])

    return validate(
        with_columns_no_inline(
            records, {name: corrected_value(name) for name in FIELDS}
        ),
        rules,
    )
