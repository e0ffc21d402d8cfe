"""Safety summary tables over the accepted records, for medical review.

Each table is aggregated in stages, from fine to coarse granularity, so that a skewed key (a large
study or a placeholder subject) is mostly pre-aggregated before its rows reach a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    sequence,
    struct,
    substring,
    trunc,
    when,
    xxhash64,
)

from vigilake.functions.dates import (
    days_between,
    format_month,
    parse_iso_date,
    to_utc_date,
)
from vigilake.functions.severity import is_high_severity, severity_name, severity_rank
from vigilake.operators.skew import group_by_hash_first, lookup
from vigilake.schema import SEVERITIES, SUBJECT_KEY
from vigilake.sources.scratch import materialize


def build_severity_rollup(processed: DataFrame) -> DataFrame:
    """Roll up event and subject counts from study, severity and onset month (level 0) to the grand total (level 3)."""
    keys = ["study_id", "severity", "onset_month"]
    study_rollup = (
        processed.withColumn("onset_month", substring("onset_date", 1, 7))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            bit_count(grouping_id()).alias("level"),
            count("*").alias("events"),
            count_distinct("subject_id").alias("subjects"),
        )
    )
    # Each subject belongs to one study, so the study totals sum to the grand total.
    rollup_levels = when(col("level") == 2, lit([2, 3])).otherwise(array("level"))
    study_id = when(col("rollup_level") < 3, col("study_id")).alias("study_id")
    return (
        study_rollup.withColumn("rollup_level", explode(rollup_levels))
        .groupBy("rollup_level", study_id, "severity", "onset_month")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("subjects").alias("subject_count"),
        )
    )


def count_subjects_by_worst_severity(processed: DataFrame) -> DataFrame:
    """Count subjects per study and term, counting each subject once under their worst severity."""
    graded_events = processed.filter(col("severity").isin(*SEVERITIES))
    severity_counts = (
        count_if(col("worst") == rank).alias(f"{name.lower()}_subjects")
        for rank, name in enumerate(SEVERITIES, start=1)
    )
    term_counts = (
        graded_events.groupBy(*SUBJECT_KEY, "adverse_event")
        .agg(F.max(severity_rank()).alias("worst"))
        .groupBy("study_id", "adverse_event")
        .agg(count("*").alias("subject_count"), *severity_counts)
    )
    study_totals = graded_events.groupBy("study_id").agg(
        count_distinct("subject_id").alias("study_subjects")
    )
    return (
        lookup(term_counts, study_totals, ["study_id"])
        .withColumn("subject_share", col("subject_count") / col("study_subjects"))
        .drop("study_subjects")
    )


def get_top_events(processed: DataFrame, limit: int = 10) -> DataFrame:
    """Return each study's most frequently reported terms, breaking ties by term in ascending order."""
    term_counts = processed.groupBy("study_id", "adverse_event").agg(
        count("*").alias("event_count"),
        count_if(is_high_severity()).alias("high_severity_count"),
    )
    # Spark applies the limit per task before the shuffle, so no single task has to hold all of a study's terms.
    rank = row_number().over(
        Window.partitionBy("study_id").orderBy(desc("event_count"), "adverse_event")
    )
    top_terms = term_counts.withColumn("event_rank", rank).filter(
        col("event_rank") <= limit
    )
    study_totals = processed.groupBy("study_id").agg(count("*").alias("study_events"))
    return top_terms.join(study_totals, "study_id").select(
        "study_id",
        "event_rank",
        "adverse_event",
        "event_count",
        "high_severity_count",
        (col("event_count") / col("study_events")).alias("event_share"),
    )


def build_monthly_snapshots(processed: DataFrame) -> DataFrame:
    """Build month-end snapshots of new, late and cumulative counts per study, from its first ingestion month on."""
    month = col("month")
    records = processed.withColumn(
        "month", trunc(to_utc_date("ingestion_timestamp"), "month")
    )
    event_counts = records.groupBy("study_id", "month").agg(
        count("*").alias("new_events"),
        count_if(substring("report_date", 1, 7) < format_month(month)).alias(
            "late_events"
        ),
    )
    subject_counts = (
        records.groupBy(*SUBJECT_KEY)
        .agg(F.min(month).alias("month"))
        .groupBy("study_id", "month")
        .agg(count("*").alias("new_subjects"))
    )
    active_months = materialize(
        event_counts.join(subject_counts, ["study_id", "month"], "left")
    )

    # Forward-fill the cumulative counts into months with no records.
    study_window = Window.partitionBy("study_id").orderBy(month)
    last_month = active_months.select(F.max(month)).scalar()
    running_totals = active_months.withColumns(
        {
            "cumulative_events": F.sum("new_events").over(study_window),
            "cumulative_subjects": F.sum("new_subjects").over(study_window),
            "until": coalesce(
                add_months(lead(month).over(study_window), -1), last_month
            ),
        }
    )
    gap_months = months_between("until", month).cast("int")
    is_active = col("months_on") == 0
    return running_totals.withColumn(
        "months_on", explode(sequence(lit(0), gap_months))
    ).select(
        "study_id",
        format_month(add_months(month, "months_on")).alias("cut_month"),
        *(
            when(is_active, col(name)).otherwise(0).alias(name)
            for name in ("new_events", "late_events")
        ),
        "cumulative_events",
        "cumulative_subjects",
    )


def build_subject_profiles(processed: DataFrame) -> DataFrame:
    """Summarize each subject's events, including the earliest event at their worst severity."""
    severity_sort_key = struct(
        (-severity_rank()).alias("mildness"), "onset_date", "adverse_event", "severity"
    )
    term_stats = group_by_hash_first(processed, *SUBJECT_KEY, "adverse_event").agg(
        count("*").alias("event_count"),
        F.min("onset_date").alias("first_onset"),
        F.max("onset_date").alias("last_onset"),
        F.min(severity_sort_key).alias("worst"),
    )
    worst_event = F.min("worst")
    profiles = group_by_hash_first(term_stats, *SUBJECT_KEY).agg(
        F.sum("event_count").alias("event_count"),
        count("*").alias("distinct_events"),
        F.min("first_onset").alias("first_onset"),
        F.max("last_onset").alias("last_onset"),
        worst_event["severity"].alias("worst_severity"),
        worst_event["adverse_event"].alias("worst_event"),
        worst_event["onset_date"].alias("worst_onset"),
    )
    return profiles.drop("_order")


def find_escalations(processed: DataFrame) -> DataFrame:
    """Find the report dates on which a subject's event was more severe than on its previous report date."""
    series_keys = [*SUBJECT_KEY, "adverse_event"]
    daily_severity = (
        processed.filter(col("severity").isin(*SEVERITIES))
        .withColumn("day", parse_iso_date(col("report_date")))
        .groupBy(*series_keys, "day")
        .agg(F.max(when(col("day").isNotNull(), severity_rank())).alias("rank"))
        .filter(col("rank").isNotNull())
    )
    # Each series now has at most one row per calendar day, regardless of its report count.
    series_window = Window.partitionBy(xxhash64(*series_keys), *series_keys).orderBy(
        "day"
    )
    day = col("day")
    previous_day = col("previous_day")
    return (
        daily_severity.withColumns(
            {
                "previous_day": lag(day).over(series_window),
                "previous_rank": lag("rank").over(series_window),
            }
        )
        .filter(col("rank") > col("previous_rank"))
        .select(
            *series_keys,
            day.cast("string").alias("report_date"),
            severity_name(col("rank")).alias("severity"),
            previous_day.cast("string").alias("previous_report_date"),
            severity_name(col("previous_rank")).alias("previous_severity"),
            days_between(previous_day, day).alias("days_between"),
        )
    )
