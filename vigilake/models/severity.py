"""Prediction of the probability that a report is severe or life-threatening, without using its severity field."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log2,
    lower,
    regexp_replace,
    trim,
    when,
)

from vigilake.functions.dates import reporting_lag
from vigilake.functions.severity import is_high_severity
from vigilake.operators.skew import lookup
from vigilake.sources.scratch import materialize

# Matches a free-text remark after the term, including its leading delimiter.
_REMARK_PATTERN = r"(?s)(?:[,;(@]| - ).*"

# Precision of the prior on each log-odds adjustment; 4 means a standard deviation of 0.5.
_RIDGE_PENALTY = 4.0

# Grouping keys of the adjustments. Each is fitted to the residuals of the term and all earlier adjustments.
_ADJUSTMENTS = (("lag_band",), ("study_id", "lag_band"))


@dataclass(frozen=True, eq=False)
class SeverityModel:
    """Per-term share of high-severity reports, adjusted for the study's reporting lag.

    Shares are empirical Bayes estimates: a rare text is shrunk towards its normalized term, and a rare
    term towards the overall share. Parameters are stored as DataFrames to scale to any number of terms.
    """

    overall_share: float
    term_shares: DataFrame
    text_shares: DataFrame
    adjustments: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, processed: DataFrame) -> "SeverityModel":
        """Fit on accepted records, scanning them only once."""
        report_counts = materialize(
            processed.groupBy(
                "study_id", "adverse_event", _lag_band().alias("lag_band")
            )
            .agg(
                count("*").alias("reports"), count_if(is_high_severity()).alias("high")
            )
            .withColumn("term", _normalize_term())
        )
        count_aggs = (F.sum("reports").alias("reports"), F.sum("high").alias("high"))
        term_counts = report_counts.groupBy("term").agg(*count_aggs)
        overall_share, prior_strength = _fit_beta_prior(term_counts)

        def shrink_to_prior(prior: Column) -> Column:
            return (col("high") + prior * prior_strength) / (
                col("reports") + prior_strength
            )

        term_shares = materialize(
            term_counts.select(
                "term", shrink_to_prior(lit(overall_share)).alias("term_share")
            )
        )
        text_counts = lookup(
            report_counts.groupBy("term", "adverse_event").agg(*count_aggs),
            term_shares,
            ["term"],
        )
        text_shares = materialize(
            text_counts.select(
                "adverse_event", shrink_to_prior(col("term_share")).alias("text_share")
            )
        )

        adjustments = []
        scored = report_counts.join(
            text_shares.withColumnRenamed("text_share", "high_probability"),
            "adverse_event",
        )
        for keys in _ADJUSTMENTS:
            adjustments.append(
                materialize(scored.groupBy(*keys).agg(_newton_step().alias("shift")))
            )
            scored = _apply_adjustment(scored, adjustments[-1])
        return cls(overall_share, term_shares, text_shares, tuple(adjustments))

    def predict(self, records: DataFrame) -> DataFrame:
        """Add `high_probability` to every record, including those with null, malformed or unseen values."""
        scored = (
            records.withColumn("lag_band", _lag_band())
            .join(self.text_shares, "adverse_event", "left")
            # Regex normalization is expensive, so run it only on unseen texts.
            .withColumn(
                "term",
                when(col("text_share").isNull(), _normalize_term()).otherwise(
                    col("adverse_event")
                ),
            )
            .join(self.term_shares, "term", "left")
            .withColumn(
                "high_probability",
                coalesce("text_share", "term_share", lit(self.overall_share)),
            )
        )
        for adjustment in self.adjustments:
            scored = _apply_adjustment(scored, adjustment)
        return scored.select(*records.columns, "high_probability")


def _normalize_term() -> Column:
    cleaned = regexp_replace(
        regexp_replace("adverse_event", _REMARK_PATTERN, ""), r"[^\p{L}\p{N}]+", " "
    )
    return lower(trim(cleaned))


def _lag_band() -> Column:
    """Bucket the lag into log-scale bands that start one day wide; -1 if the dates give no usable lag."""
    return coalesce(floor(log2(reporting_lag() + 1) * 2), lit(-1))


def _fit_beta_prior(term_counts: DataFrame) -> tuple[float, float]:
    """Return the overall share and the prior strength in reports, estimated from the within-term correlation."""
    report_count = col("reports").cast("double")
    high_count = col("high").cast("double")
    share, within_variance = term_counts.select(
        F.sum(high_count) / F.sum(report_count),
        F.sum(
            when(
                report_count > 1,
                high_count * (report_count - high_count) / (report_count - 1),
            )
        )
        / F.sum(when(report_count > 1, report_count)),
    ).first()
    if share is None:
        return 0.5, 1.0
    if within_variance is None or share in (0, 1):
        return share, 1.0
    correlation = min(max(1 - within_variance / (share * (1 - share)), 0.002), 0.999)
    return share, 1 / correlation - 1


def _newton_step() -> Column:
    """Build an aggregate for the log-odds shift that moves a group's expected count towards its observed count."""
    probability = col("high_probability")
    expected = col("reports") * probability
    step = F.sum(col("high") - expected) / (
        F.sum(expected * (1 - probability)) + _RIDGE_PENALTY
    )
    # A single Newton step overshoots when the expected count is far too low; asinh damps only large steps.
    return asinh(step)


def _apply_adjustment(scored: DataFrame, adjustment: DataFrame) -> DataFrame:
    join_keys = [name for name in adjustment.columns if name != "shift"]
    probability = col("high_probability")
    scaled = probability * exp(coalesce("shift", lit(0.0)))
    return (
        scored.join(adjustment, join_keys, "left")
        .withColumn("high_probability", scaled / (scaled + (1 - probability)))
        .drop("shift")
    )
