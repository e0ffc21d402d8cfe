"""Anomaly detection for delivered files, based on per-study historical baselines."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    max_by,
    sequence,
    sqrt,
    struct,
    trim,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from vigilake.functions.dates import reporting_lag
from vigilake.functions.numbers import most_frequent
from vigilake.functions.rules import is_valid
from vigilake.functions.severity import severity_rank
from vigilake.operators.skew import lookup
from vigilake.schema import PROCESSED
from vigilake.session import run_concurrently
from vigilake.sources.scratch import materialize, measured
from vigilake.sources.zones import union_zones

# Per-record measures and their variance floors. The floor prevents a single record from triggering
# an alert for a study with zero historical variance.
MEASURES = {"rejections": 0.05, "severity": 0.25, "terms": 1.0, "lag": 0.25}

# Z-score thresholds for flagging a file. Measures are tested once per study in a file, volume only once per file.
THRESHOLDS = {"volume": 3.0, **dict.fromkeys(MEASURES, 4.5)}

# Expected run-to-run drift, in per-record standard deviations. Without it every large file would
# be flagged.
_DRIFT = 0.2

# The measures are skewed, so small-sample means have heavier tails than a normal distribution: two consecutive rejects
# are common. The variance of the mean is doubled at this sample size, and the correction decays for larger samples.
_SMALL_SAMPLE_ALLOWANCE = 3

_MIN_VOLUME_VARIANCE = 0.25

# Lags are counted in log-scale bins covering up to ten thousand years. Each bin gets a pseudocount so that
# lags never observed in a study still rank in order of length.
_LAG_BINS_PER_DOUBLING = 4
_LAG_BINS = 22 * _LAG_BINS_PER_DOUBLING
_EMPTY_BIN_PSEUDOCOUNT = 0.02

# Number of runs at which a study's own history has the same weight as the global prior.
_PRIOR_WEIGHT_RUNS = 5


@dataclass(frozen=True, eq=False)
class UsualVolumes:
    """Baseline delivery size per leading study (the study with the most records in a delivery).

    A file typically contains one study's export plus a few records from many other studies, which
    say nothing about those studies' export sizes. Sizes are compared on a log scale.
    """

    studies: DataFrame
    mean: float
    variance: float

    @classmethod
    def fit(cls, processed: DataFrame) -> "UsualVolumes":
        """Fit on previous runs, identified by their ingestion timestamps."""
        runs = (
            processed.groupBy("ingestion_timestamp", "study_id")
            .count()
            .groupBy("ingestion_timestamp")
            .agg(
                most_frequent("study_id", "count").alias("leading_study"),
                log(F.sum("count")).alias("size"),
            )
        )
        study_stats = runs.groupBy("leading_study").agg(
            F.count("*").alias("runs"),
            avg("size").alias("mean"),
            var_pop("size").alias("variance"),
        )
        between, within = (
            _moments(col(name), col("runs")) for name in ("mean", "variance")
        )
        return cls(
            *measured(
                study_stats, between["mean"], between["variance"] + within["mean"]
            )
        )

    def score(self, files: DataFrame) -> DataFrame:
        """Add `volume_score`, the z-score of log `records` against the baseline for the file's `leading_study`."""
        runs = zeroifnull("runs")

        def shrink_to_prior(name: str, prior: float) -> Column:
            return (zeroifnull(name) * runs + lit(prior) * _PRIOR_WEIGHT_RUNS) / (
                runs + _PRIOR_WEIGHT_RUNS
            )

        stddev = sqrt(
            greatest(
                shrink_to_prior("variance", self.variance), lit(_MIN_VOLUME_VARIANCE)
            )
        )
        score = (log("records") - shrink_to_prior("mean", self.mean)) / stddev
        return lookup(files, self.studies, ["leading_study"]).select(
            *files.columns, score.alias("volume_score")
        )


@dataclass(frozen=True, eq=False)
class DeliveryHabits:
    """Per-study baselines: delivery volume, and the mean and variance of each per-record measure.

    The measures are the rejection indicator, the severity rank, the term's rarity within the study,
    and the log-odds of the reporting lag's percentile rank within the study.
    """

    volumes: UsualVolumes
    term_counts: DataFrame
    lag_ranks: DataFrame
    studies: DataFrame

    @classmethod
    def fit(cls, processed: DataFrame, quarantine: DataFrame) -> "DeliveryHabits":
        """Fit baselines on the processed and quarantine zones written by previous runs."""
        history = _with_measures(
            union_zones(processed, quarantine), valid=col("zone") == PROCESSED
        )
        by_study = history.groupBy("study_id").agg(
            F.count("*").alias("past_records"),
            *(
                _moments(col(name), lit(1)).alias(name)
                for name in ("rejections", "severity")
            ),
        )
        by_term = processed.groupBy("study_id", _term_hash().alias("term")).agg(
            F.count("*").alias("seen")
        )
        materialize_jobs = (
            partial(materialize, df) for df in (by_term, _lag_ranks(history), by_study)
        )
        volumes, term_counts, lag_ranks, baselines = run_concurrently(
            processed.sparkSession,
            [partial(UsualVolumes.fit, processed), *materialize_jobs],
        )
        frequency = col("seen")
        # Use leave-one-out counts so historical records are scored the same way as new ones.
        rarity_stats = term_counts.groupBy("study_id").agg(
            _moments(_rarity(frequency - 1), frequency).alias("terms")
        )
        lag_stats = lag_ranks.groupBy("study_id").agg(
            _moments(col("lag"), frequency).alias("lag")
        )
        baselines = baselines.join(rarity_stats, "study_id").join(
            lag_stats, "study_id", "left"
        )
        return cls(volumes, term_counts, lag_ranks, materialize(baselines))

    def assess(
        self, records: DataFrame, thresholds: dict[str, float] = THRESHOLDS
    ) -> DataFrame:
        """Return one row per file with anomaly scores for its volume and each measure.

        A measure's score is the most extreme signed z-score among the whole file and each study
        in it. `reasons` lists the scores that reach their thresholds, plus `new_study` if most
        valid records belong to studies with no history.
        """
        max_abs_score = greatest(*(F.abs(_part_score(name)) for name in MEASURES))
        most_anomalous_study = max_by(
            "study_id",
            when(max_abs_score.isNotNull(), struct(max_abs_score, "study_id")),
        )
        new_study_records = F.sum(
            when(col("past_records").isNull(), col("valid_records"))
        )
        files = (
            self._parts(records)
            .groupBy("file_id")
            .agg(
                F.min("landed_at").alias("landed_at"),
                F.sum("records").alias("records"),
                most_frequent("study_id", "records").alias("leading_study"),
                most_anomalous_study.alias("oddest_study"),
                (new_study_records * 2 > F.sum("valid_records")).alias("new_study"),
                *(
                    _most_extreme_score(name).alias(f"{name}_score")
                    for name in MEASURES
                ),
            )
        )
        reasons = array(
            *(
                when(F.abs(f"{name}_score") >= threshold, name)
                for name, threshold in thresholds.items()
            ),
            when(col("new_study"), "new_study"),
        )
        return (
            self.volumes.score(files)
            .withColumn("reasons", array_compact(reasons))
            .withColumn("unusual", array_size("reasons") > 0)
            .drop("new_study")
        )

    def _parts(self, records: DataFrame) -> DataFrame:
        """Compute each measure's `count` and summed standardized `deviation` from baseline, per file and study."""
        file_study_stats = (
            lookup(
                _with_measures(records, is_valid()),
                self.lag_ranks.drop("seen"),
                ["study_id", "lag_bin"],
            )
            .withColumn("term", _term_hash())
            .join(self.term_counts.select("term", "seen"), "term", "left")
            .withColumn("terms", when(col("valid"), _rarity(zeroifnull("seen"))))
            .groupBy("file_id", "study_id")
            .agg(
                F.min("landed_at").alias("landed_at"),
                F.count("*").alias("records"),
                count_if("valid").alias("valid_records"),
                *(F.count(name).alias(f"{name}_count") for name in MEASURES),
                *(F.sum(name).alias(f"{name}_sum") for name in MEASURES),
            )
        )

        def standardize(name: str) -> Column:
            baseline = col(name)
            count = col(f"{name}_count")
            stddev = sqrt(greatest(baseline["variance"], lit(MEASURES[name])))
            deviation = (col(f"{name}_sum") - count * baseline["mean"]) / stddev
            return when(
                deviation.isNotNull(),
                struct(count.alias("count"), deviation.alias("deviation")),
            )

        return lookup(file_study_stats, self.studies, ["study_id"]).withColumns(
            {name: standardize(name) for name in MEASURES}
        )


def _with_measures(records: DataFrame, valid: Column) -> DataFrame:
    """Add `valid`, `lag_bin` and the measures that depend only on the record itself."""
    is_accepted, days = col("valid"), col("days")
    return records.withColumns({"valid": valid, "days": reporting_lag()}).withColumns(
        {
            "rejections": (~is_accepted).cast("double"),
            "severity": when(is_accepted, severity_rank().cast("double")),
            "lag_bin": when(
                is_accepted, (log2(days + 1) * _LAG_BINS_PER_DOUBLING).cast("int")
            ),
        }
    )


def _lag_ranks(history: DataFrame) -> DataFrame:
    """Return the count (`seen`) and the log-odds of the percentile rank (`lag`) per study and `lag_bin`."""
    counts = (
        history.filter(col("lag_bin").isNotNull())
        .groupBy("study_id", "lag_bin")
        .agg(F.count("*").alias("seen"))
    )
    bins = (
        counts.select("study_id")
        .distinct()
        .withColumn("lag_bin", explode(sequence(lit(0), lit(_LAG_BINS))))
    )
    weight = col("seen") + _EMPTY_BIN_PSEUDOCOUNT
    study_window = Window.partitionBy("study_id")
    midrank = F.sum(weight).over(study_window.orderBy("lag_bin")) - weight / 2
    histogram = bins.join(counts, ["study_id", "lag_bin"], "left").fillna({"seen": 0})
    return histogram.withColumn(
        "lag", log(midrank / (F.sum(weight).over(study_window) - midrank))
    )


def _z_score(count: Column, deviation: Column, past_records: Column) -> Column:
    standard_error = sqrt(
        (1 + _SMALL_SAMPLE_ALLOWANCE / count) / count + 1 / past_records + _DRIFT**2
    )
    return deviation / count / standard_error


def _part_score(name: str) -> Column:
    return _z_score(col(f"{name}.count"), col(f"{name}.deviation"), col("past_records"))


def _most_extreme_score(name: str) -> Column:
    """Build an aggregate that picks the per-study or whole-file score with the largest absolute value."""
    study_score = _part_score(name)
    file_score = _z_score(
        F.sum(f"{name}.count"), F.sum(f"{name}.deviation"), F.sum("past_records")
    )
    highest = greatest(F.max(study_score), file_score)
    lowest = least(F.min(study_score), file_score)
    return when(highest >= -lowest, highest).otherwise(lowest)


def _term_hash() -> Column:
    """Hash the study id and normalized term into a single join key."""
    return xxhash64("study_id", lower(trim("adverse_event")))


def _rarity(frequency: Column) -> Column:
    return -log(frequency + 0.1)


def _moments(measure: Column, weight: Column) -> Column:
    """Build an aggregate for the weighted `mean` and `variance` of the non-null values."""
    total_weight = F.sum(when(measure.isNotNull(), weight))
    mean = F.sum(measure * weight) / total_weight
    return struct(
        mean.alias("mean"),
        (F.sum(measure * measure * weight) / total_weight - mean * mean).alias(
            "variance"
        ),
    )
