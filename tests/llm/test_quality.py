"""Tests for text metrics against a Python reference, and for the false rejection bound of calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    LABELS_SCHEMA,
    make_edge_case_rows,
    collect_by_doc_id,
    make_corpus_df,
    make_document,
    documents,
    get_physical_plan,
    generate_text,
    uses_python_workers,
    read_parquet_rows,
    split_words,
)
from tests.support import collect_multiset, collect_dicts, make_df
from vigilake.llm import queries
from vigilake.llm.quality import (
    RiskLimit,
    calibrate_cutoffs,
    evaluate_quality,
    compute_text_metrics,
    max_allowed_failures,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        row["doc_id"],
        *counts,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_text_metrics_at_boundary_values(spark):
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        " ".join(unique_words[:15] + unique_words[:45]),
        " ".join(unique_words[:15] + unique_words[:44]),
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \n \nx\nx \nx\r\n\n<#*$%&|> \U0001f600",
    ]
    expected = Counter(
        base_counts(make_document(doc_id, text)) for doc_id, text in enumerate(texts)
    )
    assert (
        collect_multiset(
            compute_text_metrics(make_corpus_df(spark, texts)), *BASE_COLUMNS
        )
        == expected
    )
    assert [failed for *_, failed in sorted(expected)][:4] == [True, False, False, True]


def test_query_matches_reference_counts_without_python_workers(spark, sample_tables):
    result_df = queries.quality_verdicts(spark, sample_tables)
    assert collect_multiset(result_df, *BASE_COLUMNS) == Counter(
        map(base_counts, read_parquet_rows(sample_tables))
    )
    assert (True, True) not in collect_multiset(result_df, "base_failed", "kept")
    metrics_df = compute_text_metrics(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    )
    assert (
        not uses_python_workers(result_df)
        and not uses_python_workers(metrics_df)
        and "Exchange" not in get_physical_plan(metrics_df)
    )


def test_max_allowed_failures_matches_exact_binomial_bound(spark):
    def compute_exact_bound(trials):
        cdf, rate = 0, Fraction(1, 10)
        for failures in range(trials + 1):
            cdf += (
                math.comb(trials, failures)
                * rate**failures
                * (1 - rate) ** (trials - failures)
            )
            if cdf > Fraction(1, 100):
                return failures - 1

    sample_sizes = [0, 1, 43, 44, 63, 64, 500, 9000]
    trials_df = make_df(
        spark, "trials bigint", [{"trials": trials} for trials in sample_sizes]
    )
    assert dict(
        trials_df.select(
            "trials", max_allowed_failures(col("trials"), 0.1, 0.01)
        ).collect()
    ) == {trials: compute_exact_bound(trials) for trials in sample_sizes}


def test_false_rejection_bound_holds_per_stratum_with_adversarial_labels(spark):
    # Good documents have uniform signals, so cutoffs c and d reject a fraction 1 - c * d of them. Most documents are labelled bad.
    rng, num_strata = random.Random(0), 20
    rows = [
        {
            "doc_id": n,
            "stratum": str(n % num_strata),
            "base_failed": False,
            "a": rng.random(),
            "b": rng.random(),
        }
        for n in range(num_strata * 1500)
    ]
    metrics_df = make_df(
        spark,
        "doc_id bigint, stratum string, base_failed boolean, a double, b double",
        rows,
    )
    labels_df = metrics_df.select(
        "doc_id", (col("doc_id") < num_strata * 500).cast("int").alias("quality")
    )

    cutoffs = collect_dicts(
        calibrate_cutoffs(
            metrics_df, labels_df, {"a": col("a"), "b": col("b")}, RiskLimit(0.1, 0.95)
        )
    )
    retention_rates = [
        math.prod(row["cutoff"] for row in cutoffs if row["stratum"] == str(n))
        for n in range(num_strata)
    ]
    assert len(cutoffs) == 2 * num_strata
    assert min(retention_rates) >= 0.9
    assert (
        sum(retention_rates) / num_strata < 0.96
    ), "the labels must use up much of the permitted share"


def test_rejects_low_quality_documents_only_in_strata_with_enough_labels(spark):
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", "### ")]
    rows = [
        make_document(
            n, transforms[n % 5](generate_text(n, 80)), lang=None if n < 300 else "rare"
        )
        for n in range(320)
    ]
    labels = [
        {"doc_id": n, "quality": int(n % 5 < 3)}
        for n in [*range(250), *range(300, 320)]
    ]
    labels += [
        {"doc_id": 0, "quality": 0},
        {"doc_id": 251, "quality": None},
        {"doc_id": None, "quality": 1},
    ]

    verdicts = collect_by_doc_id(
        evaluate_quality(documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels))
    )
    assert [n for n in range(320) if not verdicts[n]["kept"]] == [
        n for n in range(300) if n % 5 >= 3
    ]
    assert (verdicts[298]["failed_rules"], verdicts[299]["failed_rules"]) == (
        ["capitals"],
        ["non_letters", "symbols"],
    )


def test_handles_edge_case_rows_and_empty_input(spark, awkward, no_documents):
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    verdicts_df = evaluate_quality(awkward, empty_labels_df)
    assert collect_multiset(verdicts_df, *BASE_COLUMNS) == Counter(
        map(base_counts, make_edge_case_rows())
    )
    assert set(collect_multiset(verdicts_df, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }
    assert evaluate_quality(no_documents, empty_labels_df).count() == 0


def test_risk_limit_rejects_out_of_range_rate():
    with pytest.raises(ValueError):
        RiskLimit(false_rejection=5)
