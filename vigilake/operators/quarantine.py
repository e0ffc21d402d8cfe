"""Profile, repair and sample quarantined records, and measure their impact on reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    regexp_replace,
    row_number,
    shiftright,
    struct,
    translate,
    trim,
    when,
)

from vigilake.functions.numbers import ceil_div, most_frequent, row_hash
from vigilake.functions.projection import with_columns_no_inline
from vigilake.functions.rules import Rules, format_rules, is_valid
from vigilake.functions.severity import is_high_severity_normalised
from vigilake.functions.text import ascii_upper, shape
from vigilake.operators.skew import lookup, repeat_rows
from vigilake.schema import PROCESSED, QUARANTINE
from vigilake.sources.zones import union_zones

# Patterns for unambiguous date formats, each mapped to the replacement that produces YYYY-MM-DD.
DATE_FORMATS = {
    r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z": "$1-$2-$3",
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z": "$1-$2-$3",
    r"\A([0-9]{2})-([0-9]{2})-([0-9]{4})\z": "$3-$2-$1",
}

_BAND_BITS = 14


def repair_formats(quarantine: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Normalise padding, case and date formats, and return the rows that become valid with their `original` values."""

    def to_iso_format(name: str) -> Column:
        text = trim(name)
        for pattern, replacement in DATE_FORMATS.items():
            text = regexp_replace(text, pattern, replacement)
        return text

    repairs = {
        "subject_id": ascii_upper(trim("subject_id")),
        "severity": translate(ascii_upper(trim("severity")), " -", "__"),
        "onset_date": to_iso_format("onset_date"),
        "report_date": to_iso_format("report_date"),
    }
    repaired = with_columns_no_inline(
        quarantine.withColumn("original", struct(*quarantine.columns)), repairs
    )
    is_changed = struct(*repairs) != struct(*(f"original.{name}" for name in repairs))
    return repaired.filter(is_changed & is_valid(rules))


def profile_invalid_formats(quarantine: DataFrame) -> DataFrame:
    """Group malformed values by field and character pattern to show which formats senders actually use."""
    violations = (
        struct(
            lit(rule.field).alias("field_name"),
            when(rule.violated, col(rule.field)).alias("value"),
        )
        for rule in format_rules()
    )
    value_counts = (
        quarantine.select(inline(array(*violations)))
        .filter(col("value").isNotNull())
        .groupBy("field_name", "value")
        .agg(count("*").alias("copies"))
    )
    return value_counts.groupBy("field_name", shape(col("value")).alias("shape")).agg(
        F.sum("copies").alias("value_count"),
        count("*").alias("distinct_values"),
        most_frequent("value", "copies").alias("commonest_value"),
    )


def count_quarantined_high_severity(
    processed: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count each study's high-severity events that are missing from the safety report because they are quarantined."""

    def count_high_severity(zone: str) -> Column:
        return F.sum(
            when(
                (col("zone") == zone) & is_high_severity_normalised(), col("count")
            ).otherwise(0)
        )

    total_high = col("accepted_high") + col("quarantined_high")
    # Pre-aggregate by raw severity value so that normalisation runs once per group instead of once per row.
    return (
        union_zones(processed, quarantine)
        .groupBy("study_id", "severity", "zone")
        .count()
        .groupBy("study_id")
        .agg(
            count_high_severity(PROCESSED).alias("accepted_high"),
            count_high_severity(QUARANTINE).alias("quarantined_high"),
        )
        .filter(total_high > 0)
        .withColumn("hidden_share", col("quarantined_high") / total_high)
    )


def sample_for_review(
    quarantine: DataFrame, inverse_fraction: int = 50, min_rows: int = 5, seed: int = 0
) -> DataFrame:
    """Return an exact-size random sample stratified by study, with each study's row count as `stratum_rows`.

    Each copy of a row gets its own seeded hash of the row's values, so the sample does not depend on input
    order or partitioning. The rows with the lowest hashes in each study are selected. Counting rows per
    hash bucket gives each bucket's quota, so only individual buckets are sorted and never a whole study.
    """
    columns = quarantine.columns
    row_counts = quarantine.groupBy(*columns).agg(count("*").alias("copies"))
    sample_hash = row_hash(seed, col("copy"), *map(col, columns))
    hashed_rows = (
        repeat_rows(row_counts, "copies", number_as="copy")
        .withColumn("lot", sample_hash)
        .withColumn("band", shiftright("lot", 64 - _BAND_BITS))
    )

    study_window = Window.partitionBy("study_id")
    sample_size = greatest(
        lit(min_rows), ceil_div(col("stratum_rows"), inverse_fraction)
    )
    rows_in_lower_buckets = F.sum("lots").over(study_window.orderBy("band")) - col(
        "lots"
    )
    bucket_quotas = (
        hashed_rows.groupBy("study_id", "band")
        .agg(count("*").alias("lots"))
        .withColumn("stratum_rows", F.sum("lots").over(study_window))
        .withColumn("places", sample_size - rows_in_lower_buckets)
        .filter(col("places") > 0)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("study_id", "band").orderBy("lot", *columns)
    )
    return (
        lookup(hashed_rows, bucket_quotas, ["study_id", "band"], "inner")
        .withColumn("place", rank_in_bucket)
        .filter(col("place") <= col("places"))
        .select(*columns, "stratum_rows")
    )
