"""Signal detection for event terms that a study reports more often than expected. Each case is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log2, try_divide, when

from vigilake.functions.dates import days_between, to_utc_date
from vigilake.operators.skew import lookup
from vigilake.schema import CASE_KEY
from vigilake.sources.scratch import materialize


def compute_reporting_ratios(processed: DataFrame, min_cases: int = 3) -> DataFrame:
    """Compute the proportional reporting ratio: a term's share of a study's cases over its share in all other studies."""
    counts = materialize(
        processed.select(*CASE_KEY)
        .distinct()
        .groupBy("study_id", "adverse_event")
        .agg(count("*").alias("case_count"))
    )
    case_count = col("case_count")
    study_totals = counts.groupBy("study_id").agg(
        F.sum(case_count).alias("study_cases")
    )
    term_totals = counts.groupBy("adverse_event").agg(
        F.sum(case_count).alias("term_cases")
    )
    total_cases = counts.select(F.sum(case_count)).scalar()

    contingency = lookup(
        lookup(counts.filter(case_count >= min_cases), study_totals, ["study_id"]),
        term_totals,
        ["adverse_event"],
    ).select(
        "study_id",
        "adverse_event",
        "case_count",
        "study_cases",
        (col("term_cases") - case_count).alias("other_case_count"),
        (total_cases - col("study_cases")).alias("other_cases"),
    )
    ratio = (case_count / col("study_cases")) / (
        col("other_case_count") / col("other_cases")
    )
    return contingency.withColumn(
        "reporting_ratio", when(col("other_case_count") > 0, ratio)
    )


def find_rising_terms(
    processed: DataFrame, recent_days: int = 90, min_cases: int = 3
) -> DataFrame:
    """Compare a term's recent case count in a study with the count expected from its share of earlier cases.

    A case is recent if it was first ingested in the last `recent_days` UTC days of the zone's data. The
    metric is the information component, log2(observed / expected) with shrinkage, and `signal`
    is true when its 95% interval lies above zero (Norén, Hopstadius and Bate, 2013).
    """
    latest_ingestion = processed.select(F.max("ingestion_timestamp")).scalar()
    counts = materialize(
        processed.groupBy(*CASE_KEY)
        .agg(F.min("ingestion_timestamp").alias("first_ingested"))
        .withColumn(
            "recent",
            days_between(to_utc_date("first_ingested"), to_utc_date(latest_ingestion))
            < recent_days,
        )
        .groupBy("study_id", "adverse_event")
        .agg(
            count_if("recent").alias("recent_cases"),
            count_if(~col("recent")).alias("earlier_cases"),
        )
    )
    growth = try_divide(F.sum("recent_cases"), F.sum("earlier_cases"))
    study_growth = (
        counts.groupBy("study_id")
        .agg(growth.alias("growth"))
        .filter(col("growth").isNotNull())
    )

    observed = col("recent_cases") + 0.5
    expected = col("earlier_cases") * col("growth")
    information_component = log2(observed / (expected + 0.5))
    lower_bound = information_component - 3.3 * observed**-0.5 - 2 * observed**-1.5
    return lookup(
        counts.filter(col("recent_cases") >= min_cases),
        study_growth,
        ["study_id"],
        "inner",
    ).select(
        *counts.columns,
        expected.alias("expected_cases"),
        F.round(information_component, 3).alias("information_component"),
        (lower_bound > 0).alias("signal"),
    )
