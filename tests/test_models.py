"""Tests for the models, evaluated on held-out records."""

import math
import random
from collections import defaultdict
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col

from tests.support import (
    timestamp_at,
    collect_multiset,
    get_data_dir,
    collect_dicts,
    make_df,
    make_record,
)
from vigilake.functions.dates import reporting_lag
from vigilake.models.deliveries import DeliveryHabits, UsualVolumes
from vigilake.models.error_profiles import cluster_profiles, build_error_profiles
from vigilake.models.lag import LagModel
from vigilake.models.severity import SeverityModel
from vigilake.queries import models
from vigilake.schema import FIELDS, HIGH_SEVERITIES, SEVERITIES
from vigilake.sources.tables import read_table

EDGE_CASE_RECORDS = [
    dict.fromkeys(FIELDS),
    make_record(study_id="unseen", adverse_event="Unseen", severity="unseen"),
    make_record(onset_date="soon", adverse_event=""),
    make_record(onset_date="9999-12-31"),
    make_record(report_date="2024-01-04"),
]


def make_dates_with_delay(days: int) -> dict:
    return {
        "onset_date": f"{timestamp_at():%F}",
        "report_date": f"{timestamp_at(days=days):%F}",
    }


def group_values_by_key(
    rows: list[dict], key_col: str, value_col: str
) -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_col]].append(row[value_col])
    return groups


def test_severity_model_generalizes_term_risk_to_unseen_text(spark):
    rng = random.Random(1)
    risks = {"Rash": 0.05, "Chest pain": 0.4, "Sepsis": 0.9}
    history = [
        make_record(
            adverse_event=term,
            severity="SEVERE" if rng.random() < risks[term] else "MILD",
        )
        for term in rng.choices(list(risks), k=3000)
    ]
    model = SeverityModel.fit(make_df(spark, "processed_history", history))

    expected = risks | {"SEPSIS, day 3": 0.9, " chest-pain (left)": 0.4}
    test_records = [
        make_record(adverse_event=text) for text in expected
    ] + EDGE_CASE_RECORDS
    probabilities = [
        row["high_probability"]
        for row in collect_dicts(
            model.predict(make_df(spark, "processed_history", test_records))
        )
    ]
    assert probabilities[: len(expected)] == pytest.approx(
        list(expected.values()), abs=0.05
    )
    assert len(probabilities) == len(test_records) and all(
        0 <= probability <= 1 for probability in probabilities
    )


def test_severity_model_outperforms_per_text_rate_baseline(spark, sample_tables):
    is_high = col("severity").isin(*HIGH_SEVERITIES).cast("int")
    history = collect_dicts(
        read_table(spark, sample_tables, "processed_history").withColumn(
            "high", is_high
        )
    )
    labels_by_text = group_values_by_key(history, "adverse_event", "high")
    overall_rate = [fmean(row["high"] for row in history)]
    labeled_df = read_table(spark, sample_tables, "raw_adverse_events").filter(
        col("severity").isin(*SEVERITIES)
    )
    predictions_df = models.predict_high_severity(spark, sample_tables)
    rows = collect_dicts(
        labeled_df.withColumn("high", is_high).join(
            predictions_df, ["file_id", "line_no"]
        )
    )

    model_mse = fmean((row["high_probability"] - row["high"]) ** 2 for row in rows)
    assert model_mse < fmean(
        (fmean(labels_by_text.get(row["adverse_event"], overall_rate)) - row["high"])
        ** 2
        for row in rows
    )


def test_lag_model_requires_enough_reports_for_study_specific_estimate(spark):
    history = [
        make_record(study_id="usual", **make_dates_with_delay(days))
        for days in [2, 3, 4] * 200
    ]
    history += [
        make_record(study_id="slow", **make_dates_with_delay(days))
        for days in [19, 20, 21, 36_500] * 30
    ]
    history += [
        make_record(study_id="young", **make_dates_with_delay(50)),
        make_record(severity="SEVERE", **make_dates_with_delay(0)),
    ]
    model = LagModel.fit(make_df(spark, "processed_history", history))

    test_df = make_df(
        spark,
        "processed_history",
        [make_record(study_id=study) for study in ("usual", "slow", "young")],
    )
    assert set(
        collect_multiset(model.predict(test_df), "study_id", "expected_days")
    ) == {("usual", 3), ("slow", 20), ("young", 3)}
    assert collect_multiset(
        model.predict(make_df(spark, "processed_history", EDGE_CASE_RECORDS)),
        "expected_days",
    ) == {(3,): 5}


def test_lag_model_learns_long_lags_and_never_predicts_negative_lags(spark):
    lags = {"usual": [3] * 600, "quarterly": [90] * 200, "swapped": [-5] * 50}
    history = [
        make_record(study_id=study, **make_dates_with_delay(days))
        for study in lags
        for days in lags[study]
    ]
    test_df = make_df(
        spark, "processed_history", [make_record(study_id=study) for study in lags]
    )
    predictions_df = LagModel.fit(make_df(spark, "processed_history", history)).predict(
        test_df
    )
    assert set(collect_multiset(predictions_df, "study_id", "expected_days")) == {
        ("usual", 3),
        ("quarterly", 90),
        ("swapped", 0),
    }


def test_lag_model_outperforms_per_severity_median_baseline(spark, sample_tables):
    history_df = (
        read_table(spark, sample_tables, "processed_history")
        .withColumn("lag", reporting_lag())
        .dropna()
    )
    median_lags = {
        severity: median(lags)
        for severity, lags in group_values_by_key(
            collect_dicts(history_df), "severity", "lag"
        ).items()
    }
    predictions_df = models.predict_reporting_lag(spark, sample_tables).filter(
        "days_to_report <= 60"
    )
    rows = collect_dicts(
        predictions_df.join(
            read_table(spark, sample_tables, "raw_adverse_events"),
            ["file_id", "line_no"],
        )
    )

    model_mae = fmean(abs(row["expected_days"] - row["days_to_report"]) for row in rows)
    assert model_mae < fmean(
        abs(median_lags[row["severity"]] - row["days_to_report"]) for row in rows
    )


def test_each_study_is_assigned_to_nearest_centroid(spark, odd_tables):
    studies = collect_dicts(
        cluster_profiles(
            build_error_profiles(read_table(spark, odd_tables, "raw_adverse_events"))
        )
    )
    profiles_by_cluster = group_values_by_key(studies, "cluster_no", "profile")
    centroids = {
        cluster_no: [fmean(rates) for rates in zip(*profiles)]
        for cluster_no, profiles in profiles_by_cluster.items()
    }

    assert sorted(centroids) == [0, 1, 2, 3, 4]
    for study in studies:
        distances = {
            cluster_no: math.dist(study["profile"], centroid)
            for cluster_no, centroid in centroids.items()
        }
        assert study["centre_distance"] == pytest.approx(
            distances[study["cluster_no"]], abs=1e-9
        )
        assert study["centre_distance"] <= min(distances.values()) + 1e-9


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    rows = [
        make_record(study_id=study, severity="x")
        for study in ("A", "B", "B", " ", None)
    ]
    rows += [
        make_record(study_id="C", subject_id=" "),
        make_record(study_id="C", subject_id=None),
        make_record(study_id="D"),
    ]
    clustered_df = cluster_profiles(
        build_error_profiles(make_df(spark, "processed_history", rows))
    )
    assert set(
        collect_multiset(
            clustered_df,
            "study_id",
            "invalid_records",
            "profile",
            "cluster_no",
            "centre_distance",
        )
    ) == {
        ("A", 1, (0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0), 0, 0),
        ("B", 2, (0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0), 0, 0),
        ("C", 2, (1, 0, 0, 0, 0, 0, 0.5, 0, 0, 0, 0), 1, 0),
    }


def test_flags_each_delivery_anomaly_type_without_false_positives(spark):
    rng = random.Random(1)

    def make_delivery(size: int | None = None, **overrides) -> list[dict]:
        return [
            make_record(
                adverse_event=rng.choice(["Rash", "Rash", "Nausea", "Cough"]),
                severity=rng.choices(SEVERITIES, weights=[10, 6, 3, 1])[0],
                **make_dates_with_delay(rng.randrange(6)),
            )
            | overrides
            for _ in range(size or rng.randint(25, 60))
        ]

    history = [
        row
        for day in range(40)
        for row in make_delivery(ingestion_timestamp=timestamp_at(days=day))
    ]
    model = DeliveryHabits.fit(
        make_df(spark, "processed_history", history),
        make_df(spark, "quarantine_history", make_delivery(80, severity=None)),
    )
    anomalous_deliveries = {
        "volume": make_delivery(3000),
        "rejections": make_delivery(onset_date="45787"),
        "severity": make_delivery(severity="LIFE_THREATENING"),
        "terms": make_delivery(adverse_event="Never seen"),
        "lag": make_delivery(**make_dates_with_delay(45)),
        "new_study": make_delivery(study_id="S2"),
    }
    files = [
        *anomalous_deliveries.values(),
        *(make_delivery() for _ in range(20)),
        make_delivery() + EDGE_CASE_RECORDS,
    ]
    records = [
        row | {"file_id": file_id} for file_id, rows in enumerate(files) for row in rows
    ]

    results = collect_dicts(
        model.assess(make_df(spark, "raw_adverse_events", records)).orderBy("file_id")
    )
    assert [row["reasons"] for row in results] == [
        [reason] for reason in anomalous_deliveries
    ] + [[]] * 21
    assert [row["unusual"] for row in results] == [True] * len(anomalous_deliveries) + [
        False
    ] * 21

    files = [
        make_delivery(7, onset_date="45787"),
        make_delivery(7, **make_dates_with_delay(60)),
        make_delivery(7, **make_dates_with_delay(1100)),
    ]
    records = [
        row | {"file_id": file_id} for file_id, rows in enumerate(files) for row in rows
    ]
    invalid, late, years_late = collect_dicts(
        model.assess(make_df(spark, "raw_adverse_events", records)).orderBy("file_id")
    )
    assert invalid["reasons"] == ["volume", "rejections"]
    assert 4.5 < late["lag_score"] < years_late["lag_score"]


def test_volume_baseline_is_not_distorted_by_records_in_other_studies_files(spark):
    sizes = {"large": 300, "small": 10}
    history = [
        make_record(
            study_id=study, ingestion_timestamp=timestamp_at(days=day, hours=hour)
        )
        for day in range(60)
        for hour, leading_study in enumerate(sizes)
        for study in [*[leading_study] * sizes[leading_study], *sizes]
    ]
    files = [
        {"leading_study": study, "records": 300}
        for study in ("large", "small", "unseen")
    ]
    model = UsualVolumes.fit(make_df(spark, "processed_history", history))
    scored_df = model.score(
        make_df(spark, "leading_study string, records bigint", files)
    )
    assert collect_multiset(
        scored_df.filter("abs(volume_score) > 3"), "leading_study"
    ) == {("small",): 1}


def test_sample_deliveries_have_low_anomaly_rate(spark):
    flag_counts = collect_multiset(
        models.detect_unusual_deliveries(spark, get_data_dir("sf0.01")), "unusual"
    )
    assert 0 < flag_counts[(True,)] < flag_counts.total() / 10
