"""Reporting lag prediction."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, sqrt, when

from vigilake.operators.skew import lookup
from vigilake.operators.timeliness import build_lag_histogram, get_lags_at_positions
from vigilake.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class LagModel:
    """Predicts the median lag per study and severity, since the median minimizes absolute error.

    Each estimate is the severity's median across all studies, clamped to the confidence interval
    of the study's own median, so small samples have little effect. In `estimates`, severity-level
    rows have a null study_id, and the global row also has a null severity.
    """

    estimates: DataFrame

    @classmethod
    def fit(cls, processed: DataFrame, standard_errors: float = 0.5) -> "LagModel":
        """Fit on all rows with two valid dates. The median is robust to follow-ups and placeholder dates."""
        keys = ["severity", "study_id"]
        count = col("event_count")
        histogram = (
            build_lag_histogram(processed, keys)
            .groupingSets([[*keys, "lag"], ["severity", "lag"], ["lag"]], *keys, "lag")
            .agg(F.sum("events").alias("events"))
        )
        margin = (sqrt(count) * standard_errors + 1) / 2
        positions = {
            "low": when(count / 2 > margin, count / 2 - margin),
            "median": count / 2,
            "high": count / 2 + margin,
        }
        medians = materialize(get_lags_at_positions(histogram, keys, positions))
        severity_medians = medians.filter(col("study_id").isNull()).select(
            "severity", col("median").alias("usual")
        )
        days = greatest("low", least("usual", "high"), lit(0)).cast("double")
        return cls(
            materialize(
                lookup(medians, severity_medians, ["severity"]).select(
                    *keys, days.alias("days")
                )
            )
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add `expected_days`. Unseen studies and severities fall back to the severity-level or global estimate."""
        pooled_estimates = self.estimates.filter(col("study_id").isNull())
        global_estimate = (
            pooled_estimates.filter(col("severity").isNull())
            .select(F.max("days"))
            .scalar()
        )
        return (
            records.join(
                self.estimates.withColumnRenamed("days", "study_days"),
                ["severity", "study_id"],
                "left",
            )
            .join(
                pooled_estimates.select("severity", col("days").alias("severity_days")),
                "severity",
                "left",
            )
            .withColumn(
                "expected_days",
                coalesce("study_days", "severity_days", global_estimate, lit(0.0)),
            )
            .select(*records.columns, "expected_days")
        )
