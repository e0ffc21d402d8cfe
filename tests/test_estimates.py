"""Tests comparing sketch estimates and samples with exact counts."""

import math
import random
from collections import Counter, defaultdict

from tests.support import timestamp_at, collect_multiset, make_df, make_record
from vigilake.operators.estimates import (
    estimate_distinct_subjects,
    estimate_frequent_errors,
    estimate_lag_percentiles,
)
from vigilake.operators.quarantine import sample_for_review


def test_distinct_subject_estimates_are_within_tolerance_at_each_rollup_level(spark):
    rng = random.Random(1)
    study_sizes = {"large": 20_000, "47": 300, "0047": 300, "NULL": 1}
    rows = [
        make_record(
            study_id=study,
            subject_id=f"SUB-{rng.randrange(size)}",
            ingestion_timestamp=timestamp_at(days=days),
        )
        for study, size in study_sizes.items()
        for days in [0, 40] * size
    ]
    groups = defaultdict(list)
    for row in rows:
        for group_key in (
            (row["study_id"], f"{row['ingestion_timestamp']:%Y-%m}"),
            (row["study_id"], None),
            (None, None),
        ):
            groups[group_key].append((row["study_id"], row["subject_id"]))

    estimates = collect_multiset(
        estimate_distinct_subjects(make_df(spark, "processed_history", rows))
    )
    assert len(estimates) == len(groups)
    for study, month, event_count, estimated_subjects in estimates:
        exact_subjects = len(set(groups[study, month]))
        assert event_count == len(groups[study, month])
        assert abs(estimated_subjects - exact_subjects) <= 0.05 * exact_subjects


def test_lag_percentiles_are_within_rank_tolerance(spark):
    rng = random.Random(1)
    lags_by_severity = {
        "MILD": sorted(int(rng.lognormvariate(4, 1.5)) - 5 for _ in range(20_000)),
        "odd": [7],
    }
    rows = [
        make_record(
            severity=severity,
            onset_date=f"{timestamp_at():%F}",
            report_date=f"{timestamp_at(days=lag):%F}",
        )
        for severity, lags in lags_by_severity.items()
        for lag in lags
    ]
    rows += [
        make_record(onset_date="2023-02-29"),
        make_record(severity="SEVERE", report_date="soon"),
    ]

    estimates = collect_multiset(
        estimate_lag_percentiles(
            make_df(spark, "processed_history", rows).repartition(5)
        )
    )
    assert {row[:3] for row in estimates} == {
        ("MILD", "2024-06", 20_000),
        ("odd", "2024-06", 1),
    }
    for severity, _, count, *percentiles in estimates:
        for quantile, estimated_lag in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                estimated_lag
                in lags_by_severity[severity][
                    math.floor((quantile - 0.002) * count) : math.ceil(
                        (quantile + 0.002) * count
                    )
                ]
            )


def test_finds_frequent_errors_when_cardinality_exceeds_sketch_capacity(spark):
    error_counts = {"dominant": 30_000, "a, 'b'\n": 200, "": 201, "too rare": 99}
    errors = [
        *Counter(error_counts).elements(),
        *(f"unique {i}" for i in range(100_000 - sum(error_counts.values()))),
    ]
    random.Random(1).shuffle(errors)
    quarantine_df = make_df(
        spark,
        "validation_error string",
        [{"validation_error": error} for error in errors],
    )

    estimates = dict(estimate_frequent_errors(quarantine_df.repartition(3)).collect())
    assert set(estimates) == set(error_counts) - {"too rare"}
    assert all(
        abs(estimate - error_counts[error]) <= 100
        for error, estimate in estimates.items()
    )


def test_stratified_sample_has_exact_size_and_is_deterministic(spark):
    sizes_by_study = {
        "tiny": (3, 3),
        None: (6, 5),
        "": (250, 5),
        "over": (251, 6),
        "large": (5000, 100),
    }
    rows = [
        make_record(study_id=study, severity=None, adverse_event=f"Term {i % 700}")
        for study, (stratum_size, _) in sizes_by_study.items()
        for i in range(stratum_size)
    ]
    quarantine_df = make_df(spark, "quarantine_history", rows)
    sample_df = sample_for_review(quarantine_df)

    assert collect_multiset(sample_df, "study_id", "stratum_rows") == {
        (study, stratum_size): sample_size
        for study, (stratum_size, sample_size) in sizes_by_study.items()
    }
    assert collect_multiset(sample_df, *quarantine_df.columns) <= collect_multiset(
        quarantine_df
    )
    assert collect_multiset(sample_df) == collect_multiset(
        sample_for_review(
            make_df(spark, "quarantine_history", rows[::-1]).repartition(3)
        )
    )
    assert collect_multiset(sample_df) != collect_multiset(
        sample_for_review(quarantine_df, seed=1)
    )


def test_duplicate_rows_are_sampled_independently(spark):
    rows = [make_record()] * 5000 + [
        make_record(adverse_event=f"Term {i}") for i in range(10_000)
    ]
    sample_counts = collect_multiset(
        sample_for_review(make_df(spark, "quarantine_history", rows)), "adverse_event"
    )
    assert sample_counts.total() == 300
    assert 70 < sample_counts[("Rash",)] < 130
