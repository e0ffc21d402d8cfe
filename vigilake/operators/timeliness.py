"""Exact statistics on reporting lag and correction turnaround.

Percentiles are computed from histograms with one row per lag in days, so a group's records are never sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, struct, when

from vigilake.functions.dates import days_between, reporting_lag, to_utc_date
from vigilake.functions.numbers import ceil_div, percentage
from vigilake.operators.corrections import filter_applicable_corrections
from vigilake.schema import CASE_KEY, FIELDS

# Maximum days from onset to a case's first report, ordered from most to least severe.
REPORTING_DEADLINES = {"LIFE_THREATENING": 7, "SEVERE": 15}


def compute_lag_percentiles(processed: DataFrame) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum reporting lag per study and severity."""
    keys = ["study_id", "severity"]
    return _compute_lag_stats(build_lag_histogram(processed, keys), keys)


def compute_deadline_compliance(
    processed: DataFrame, deadlines: Mapping[str, int] = REPORTING_DEADLINES
) -> DataFrame:
    """Count total and late cases per study and initially reported severity, for severities with a deadline.

    Only a case's first report date is used, since the deadline does not apply to follow-up reports.
    """
    lag = col("lag")
    min_lag_by_severity = (
        F.min(when(col("severity") == name, lag)).alias(name) for name in deadlines
    )
    reports = processed.withColumn("lag", reporting_lag())
    first_reports = reports.groupBy(*CASE_KEY).agg(
        F.min(lag).alias("lag"), *min_lag_by_severity
    )
    applicable_deadlines = (
        when(
            col(name) == lag,
            struct(lit(name).alias("severity"), lit(days).alias("deadline_days")),
        )
        for name, days in deadlines.items()
    )
    case_count = F.count("*")
    late_count = count_if(lag > col("deadline_days"))
    return (
        first_reports.select(
            "study_id", "lag", coalesce(*applicable_deadlines).alias("duty")
        )
        .filter(col("duty").isNotNull())
        .select("study_id", "duty.*", "lag")
        .groupBy("study_id", "severity", "deadline_days")
        .agg(
            case_count.alias("cases"),
            late_count.alias("late_cases"),
            percentage(case_count - late_count, case_count).alias("on_time_pct"),
        )
    )


def compute_correction_turnaround(
    quarantine: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Summarize, per study, the UTC days from when a record was first quarantined to its first correction.

    Duplicate records count once. A correction that predates its record counts as zero days.
    """
    timeline = quarantine.select(*FIELDS, "ingestion_timestamp").unionByName(
        filter_applicable_corrections(corrections).select(*FIELDS, "corrected_at"),
        allowMissingColumns=True,
    )
    turnaround_days = days_between(
        to_utc_date(F.min("ingestion_timestamp")), to_utc_date(F.min("corrected_at"))
    )
    histogram = (
        timeline.groupBy(*FIELDS)
        .agg(turnaround_days.alias("waited"))
        .filter(col("waited").isNotNull())
        .groupBy("study_id", greatest("waited", lit(0)).alias("lag"))
        .agg(F.count("*").alias("events"))
    )
    return _compute_lag_stats(histogram, ["study_id"]).withColumnRenamed(
        "event_count", "corrected_records"
    )


def build_lag_histogram(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `events` per group and reporting `lag`, for records with valid onset and report dates."""
    # Filtering on lag before the aggregation would parse the dates twice.
    return (
        records.withColumn("lag", reporting_lag())
        .groupBy(*keys, "lag")
        .agg(F.count("lag").alias("events"))
        .filter(col("events") > 0)
    )


def get_lags_at_positions(
    histogram: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's `event_count`, `mean_days` and the lags at the given positions in ascending order.

    Positions are 1-based and may reference `event_count`.
    """
    group_window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "event_count": F.sum("events").over(group_window),
            "reached": F.sum("events").over(group_window.orderBy("lag")),
        }
    )
    lag = col("lag")
    return cumulative.groupBy(*keys, "event_count").agg(
        (F.sum(lag * col("events")) / F.sum("events")).alias("mean_days"),
        *(
            F.min(when(col("reached") >= position, lag)).alias(name)
            for name, position in positions.items()
        ),
    )


def _compute_lag_stats(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    count = col("event_count")
    positions = {
        "median_days": ceil_div(count, 2),
        "p90_days": ceil_div(count * 9, 10),
        "max_days": count,
    }
    return get_lags_at_positions(histogram, keys, positions)
