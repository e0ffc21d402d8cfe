"""Data quality metrics for deliveries by field, study and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    when,
)

from vigilake.functions.dates import to_utc_date, format_utc_month
from vigilake.functions.numbers import most_frequent, percentage
from vigilake.functions.rules import Rules, is_valid
from vigilake.functions.text import is_blank
from vigilake.operators.skew import lookup
from vigilake.operators.validation import validity_counts
from vigilake.schema import FIELDS, PROCESSED
from vigilake.sources.zones import union_zones


def field_profile(records: DataFrame) -> DataFrame:
    """Profile each of the six fields: null, empty and whitespace-only counts, cardinality and maximum length."""
    value = col("value")
    value_counts = (
        records.unpivot([], list(FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .agg(count("*").alias("copies"))
    )
    zero_counts = records.sparkSession.range(1).select(
        explode(lit(list(FIELDS))).alias("field_name"), lit(0).alias("copies")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.sum("copies").alias("total_rows"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            count_rows_where((value != "") & is_blank(value)).alias("whitespace_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def build_study_scorecard(processed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the percentage of valid records and the most frequent validation error per study and month."""
    counts_by_error = (
        union_zones(processed, quarantine)
        .groupBy(
            "study_id",
            format_utc_month("ingestion_timestamp").alias("ingestion_month"),
            "validation_error",
        )
        .agg(*validity_counts(col("zone") == PROCESSED))
    )
    return counts_by_error.groupBy("study_id", "ingestion_month").agg(
        F.sum("valid_records").alias("valid_records"),
        F.sum("invalid_records").alias("invalid_records"),
        percentage(F.sum("valid_records"), F.sum("total_records")).alias("valid_pct"),
        most_frequent("validation_error", "invalid_records").alias("top_error"),
    )


def find_study_id_variants(processed: DataFrame) -> DataFrame:
    """Find study IDs that differ from another only in case, spacing, punctuation or leading zeros.

    Each variant gets its own partition, so a study with two spellings is under-reported in both.
    """
    normalised_id = regexp_replace(
        lower(regexp_replace("study_id", r"[^\p{L}\p{N}]", "")), r"\A0+", ""
    )
    studies = (
        processed.groupBy("study_id")
        .agg(count("*").alias("record_count"))
        .withColumn("bare_id", normalised_id)
    )
    variant_groups = studies.groupBy("bare_id").agg(
        most_frequent("study_id", "record_count").alias("preferred_study_id"),
        count("*").alias("lookalikes"),
    )
    return lookup(
        studies, variant_groups.filter(col("lookalikes") > 1), ["bare_id"], "inner"
    ).drop("bare_id")


def compute_daily_alerts(
    records: DataFrame,
    baseline_days: int = 28,
    factor: int = 2,
    rules: Rules | None = None,
) -> DataFrame:
    """Compute the daily invalid record rate and flag days where it exceeds `factor` times the trailing baseline."""
    daily_counts = (
        records.select(
            to_utc_date("landed_at").alias("day"), is_valid(rules).alias("valid")
        )
        .groupBy("day")
        .agg(*validity_counts(col("valid")))
    )
    # Fan out each day's counts to the later days whose baseline window includes it.
    is_current_day = col("days_ahead") == 0
    counts_with_baseline = (
        daily_counts.withColumn(
            "days_ahead", explode(sequence(lit(0), lit(baseline_days)))
        )
        .groupBy(date_add("day", "days_ahead").alias("landed_day"))
        .agg(
            F.sum(when(is_current_day, col("total_records"))).alias("total_records"),
            F.sum(when(is_current_day, col("invalid_records"))).alias(
                "invalid_records"
            ),
            F.sum(when(~is_current_day, col("total_records"))).alias("baseline_total"),
            F.sum(when(~is_current_day, col("invalid_records"))).alias(
                "baseline_invalid"
            ),
        )
        .filter(col("total_records").isNotNull())
    )

    def decimal_product(left: str, right: str) -> Column:
        return col(left).cast("decimal(19, 0)") * col(right).cast("decimal(19, 0)")

    is_spike = (
        decimal_product("invalid_records", "baseline_total")
        > decimal_product("baseline_invalid", "total_records") * factor
    )
    return counts_with_baseline.select(
        "landed_day",
        "total_records",
        "invalid_records",
        (col("invalid_records") / col("total_records")).alias("invalid_share"),
        (col("baseline_invalid") / col("baseline_total")).alias("baseline_share"),
        coalesce(is_spike, lit(False)).alias("alert"),
    )
