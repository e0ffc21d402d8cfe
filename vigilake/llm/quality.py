"""Quality filters whose cutoffs are calibrated to bound the false rejection rate.

Each rule rejects documents whose signal, a ratio between 0 and 1, exceeds a cutoff. Exact binomial bounds on labelled
documents determine which cutoffs satisfy the risk limit, and the one with the fewest misclassifications is selected.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from vigilake.functions.projection import with_columns_no_inline
from vigilake.llm.corpus import WORD_PATTERN, coerce_text, tokenize
from vigilake.operators.skew import lookup
from vigilake.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Cutoffs are multiples of 1 / CUTOFF_STEPS. The guarantee requires a grid that is fixed independently of the labels.
CUTOFF_STEPS = 200


@dataclass(frozen=True)
class RiskLimit:
    """Per-stratum bound on the false rejection rate of all rules combined, which holds with probability `confidence`."""

    false_rejection: float = 0.10
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "The share must lie between 0 and 1, and the confidence between 0.5 and 1"
            )


def standard_signals() -> dict[str, Column]:
    """Return the default signal expression for each rule, built from the columns of `compute_text_metrics`."""

    def ratio(numerator: str, denominator: str) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    return {
        "symbols": ratio("n_symbols", "word_chars"),
        "non_letters": ratio("n_non_letters", "word_chars"),
        "capitals": ratio("n_capitals", "word_chars"),
        "duplicate_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
    }


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk_limit: RiskLimit = RiskLimit(),
    signals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the `compute_text_metrics` columns, `kept` and `failed_rules` (sorted by name) for each row of `docs`.

    `labels` has `doc_id` and `quality` (1 is good), and should be a random sample of each stratum. Null labels are
    ignored, and a document with conflicting labels counts as good. Null is a separate stratum. If a stratum has too
    few good labels for any cutoff to satisfy the risk limit, only the base rules apply. A signal equal to its cutoff
    passes. Null and empty texts have no words and fail the base rules; empty input returns no rows. Texts are never
    truncated, duplicate rows count as one label and get the same result, rows with a null id are unlabelled, and
    extra columns are ignored.
    """
    signals = signals or standard_signals()
    metrics = materialize(compute_text_metrics(docs, stratum_col))
    cutoffs = calibrate_cutoffs(metrics, labels, signals, risk_limit)
    cutoffs_by_stratum = cutoffs.groupBy("stratum").agg(
        map_from_entries(collect_list(struct("rule", "step"))).alias("cutoff_steps")
    )
    rule_failures = [
        when(_first_passing_step(signals[rule]) > col("cutoff_steps")[rule], rule)
        for rule in sorted(signals)
    ]
    evaluated = lookup(metrics, materialize(cutoffs_by_stratum), ["stratum"])
    evaluated = evaluated.withColumn(
        "failed_rules", array_compact(array(*rule_failures))
    )
    passes_all_rules = ~col("base_failed") & (size("failed_rules") == 0)
    return evaluated.select(
        *metrics.columns, passes_all_rules.alias("kept"), "failed_rules"
    )


def compute_text_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the counts used by the rules, and `base_failed`, without a shuffle.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words` counts words covered
    by a trigram that occurs more than once. The base rules reject texts that are too short or mostly repeated trigrams.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = with_columns_no_inline(
        docs.select(
            "doc_id", col(stratum_col).cast("string").alias("stratum"), coerce_text()
        ),
        {
            "words": tokenize(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        },
    )
    tokenized = with_columns_no_inline(tokenized, {"windows": _sorted_trigrams(words)})
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
    }
    metrics = with_columns_no_inline(
        tokenized, {name: count.cast("bigint") for name, count in counts.items()}
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return metrics.select(
        "doc_id", "stratum", *counts, base_failed.alias("base_failed")
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    signals: Mapping[str, Column],
    risk_limit: RiskLimit,
) -> DataFrame:
    """Return the best `cutoff`, its `step` and its error counts for each `stratum` and `rule` with a feasible cutoff.

    A rule that rejects k of a stratum's n good labels removes at most k + 1 of the n + 1 statistically equivalent
    blocks they define (Tukey, 1947). For any joint distribution of the signals, b blocks cover more than a fraction p
    of all good texts with probability P(Binomial(n, p) < b). This gives each stratum a budget of blocks, which is
    divided equally among the rules. The significance level is split across strata (Bonferroni correction).
    """
    doc_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    steps = array(
        *(
            struct(lit(rule).alias("rule"), _first_passing_step(s).alias("step"))
            for rule, s in signals.items()
        )
    )
    eligible_docs = metrics.filter(~col("base_failed")).select(
        "doc_id", "stratum", steps.alias("steps")
    )
    histogram = materialize(
        eligible_docs.join(doc_labels, "doc_id")
        .distinct()
        .select("stratum", "good", inline("steps"))
        .groupBy("stratum", "rule", "step")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )

    rule_stats = histogram.groupBy("stratum", "rule").agg(
        F.sum("good").alias("good_labels")
    )
    alpha = (1 - risk_limit.confidence) / max(rule_stats.count() // len(signals), 1)
    block_budget = (
        max_allowed_failures(col("good_labels"), risk_limit.false_rejection, alpha) + 1
    )
    rule_stats = rule_stats.withColumn(
        "tolerated", floor(block_budget / len(signals)) - 1
    )
    grid = rule_stats.withColumn("step", explode(sequence(lit(0), lit(CUTOFF_STEPS))))

    rule_window = Window.partitionBy("stratum", "rule")
    cumulative_window = rule_window.orderBy("step")
    candidates = (
        lookup(grid, histogram, ["stratum", "rule", "step"])
        .fillna(0, ["good", "bad"])
        .withColumn(
            "good_rejected", col("good_labels") - F.sum("good").over(cumulative_window)
        )
        .withColumn("bad_kept", F.sum("bad").over(cumulative_window))
    )
    errors = struct(col("good_rejected") + col("bad_kept"), "good_rejected")
    feasible = candidates.filter(col("good_rejected") <= col("tolerated"))
    best = feasible.withColumn(
        "is_best", errors == F.min(errors).over(rule_window)
    ).filter("is_best")
    # Among cutoffs that classify all labelled documents identically, take the midpoint to maximise the margin.
    selected = best.groupBy(
        "stratum", "rule", "good_labels", "good_rejected", "bad_kept"
    ).agg(ceil((F.min("step") + F.max("step")) / 2).cast("int").alias("step"))
    return selected.withColumn("cutoff", col("step") / CUTOFF_STEPS)


def max_allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest failure count that is significantly below `rate`, or -1 if even zero failures is not.

    This is the largest k for which P(Binomial(trials, rate) <= k) is at most `alpha`. The terms are summed in log
    space to avoid underflow with millions of trials.
    """

    def make_state(log_pmf: Column, log_cdf: Column, max_failures: Column) -> Column:
        return struct(
            log_pmf.alias("log_term"),
            log_cdf.alias("log_sum"),
            max_failures.cast("bigint").alias("most"),
        )

    def add_term(state: Column, k: Column) -> Column:
        log_pmf = state["log_term"]
        prev_log_cdf = state["log_sum"]
        log_cdf = greatest(log_pmf, prev_log_cdf) + log1p(
            exp(-F.abs(log_pmf - prev_log_cdf))
        )
        next_log_pmf = log_pmf + log((trials - k) / (k + 1) * (rate / (1 - rate)))
        return make_state(
            next_log_pmf,
            log_cdf,
            when(log_cdf <= math.log(alpha), k).otherwise(state["most"]),
        )

    initial_state = make_state(trials * math.log1p(-rate), lit(-math.inf), lit(-1))
    return aggregate(sequence(lit(0), floor(trials * rate)), initial_state, add_term)[
        "most"
    ]


def _first_passing_step(signal: Column) -> Column:
    """Return the lowest step of the cutoff grid at which the signal passes."""
    return ceil(least(greatest(signal, lit(0.0)), lit(1.0)) * CUTOFF_STEPS).cast("int")


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, shift + 1, n_trigrams).alias(f"word{shift}")
        for shift in range(3)
    ]
    starts = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("start")
    return sort_array(arrays_zip(*shifted, starts))


def _count_repeated_words(trigrams: Column) -> Column:
    def get_duplicate_positions(trigram: Column, index: Column) -> Column:
        next_trigram = get(trigrams, index + 1)
        matches = [
            trigram[f"word{shift}"] == next_trigram[f"word{shift}"]
            for shift in range(3)
        ]
        positions = [
            t["start"] + shift for t in (trigram, next_trigram) for shift in range(3)
        ]
        return when(matches[0] & matches[1] & matches[2], array(*positions))

    return size(
        array_distinct(
            flatten(array_compact(transform(trigrams, get_duplicate_positions)))
        )
    )
