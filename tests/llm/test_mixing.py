"""Test sampling thresholds against a full sort of each source, and targets against iterative budget redistribution."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    make_edge_case_rows,
    make_document,
    documents,
    uses_python_workers,
    read_parquet_rows,
    split_words,
)
from tests.support import collect_multiset, collect_dicts, make_df
from vigilake.llm import mixing, queries
from vigilake.llm.mixing import Census, plan_mix

WEIGHTS_SCHEMA = "source string, weight double"


def reference_source_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped_sources = set()
    while True:
        remaining_budget = budget - sum(3 * sizes[source] for source in capped_sources)
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        targets = {
            s: (
                3 * sizes[s]
                if s in capped_sources
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped_sources |= over_cap


def assert_matches_standard_weights(allocation: list[dict], rows: list[dict]) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_source_targets(
        sizes,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)},
        sizes.total(),
    )

    expected_doc_sizes = Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in rows
    )
    assert (
        Counter((row["doc_id"], row["size"]) for row in allocation)
        == expected_doc_sizes
    )
    for row in allocation:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_query_meets_targets_without_python_workers(spark, sample_tables):
    result = queries.source_mix(spark, sample_tables)
    assert_matches_standard_weights(
        collect_dicts(result), read_parquet_rows(sample_tables)
    )
    assert not uses_python_workers(result)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    counts = {"B": 2, "a": 60, "b": 35, "é": 10, "￿": 700, "\U0001f600": 40, None: 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        make_document(n, "w " * 10, source=source) for n, source in enumerate(sources)
    ] + [make_document(-1, "", source="")]
    assert_matches_standard_weights(
        collect_dicts(queries.plan_standard_mix(documents(spark, rows)).allocation()),
        rows,
    )


def test_source_with_null_doc_ids_meets_target(spark):
    rows = [make_document(None, f"text {n}", source="a") for n in range(200)]
    rows += [make_document(n, f"text {n}", source="b") for n in range(200)]
    docs = documents(spark, rows)
    mix = queries.plan_standard_mix(docs)
    allocation = collect_dicts(mix.allocation())
    assert_matches_standard_weights(allocation, rows)
    assert mix.apply(docs).count() == sum(row["copies"] for row in allocation)


@pytest.mark.parametrize("broadcast_bytes", [mixing.MOST_BROADCAST_BYTES, 0])
def test_thresholds_match_full_sort_and_produce_nested_samples(
    spark, like_a_cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "MOST_BROADCAST_BYTES", broadcast_bytes)
    rng, budgets = random.Random(0), (0.1, 0.5, 1.3)
    rows = [
        make_document(n, "w " * rng.randint(1, 30), source="hot" if n % 10 else "cold")
        for n in range(6000)
    ]
    corpus_stats = Census.of(documents(spark, rows), seed=3)
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [{"source": "hot", "weight": 4}, {"source": "cold", "weight": 1}],
    )
    mix = plan_mix(corpus_stats, weights, budgets)
    sampling_keys = dict(
        collect_multiset(corpus_stats.documents, "doc_id", "draw").keys()
    )
    previous_copies = {}

    for budget in budgets:
        by_source = defaultdict(list)
        for row in sorted(
            collect_dicts(mix.allocation(budget)),
            key=lambda row: sampling_keys[row["doc_id"]],
        ):
            by_source[row["source"]].append(row)
        for source_rows in by_source.values():
            full_epochs, remaining_size = divmod(
                source_rows[0]["target"], source_rows[0]["source_size"]
            )
            for row in source_rows:
                assert (
                    row["copies"]
                    == full_epochs + (2 * remaining_size >= row["size"])
                    >= previous_copies.get(row["doc_id"], 0)
                )
                remaining_size, previous_copies[row["doc_id"]] = (
                    remaining_size - row["size"],
                    row["copies"],
                )


def test_excludes_sources_with_zero_or_missing_weight(spark):
    docs = documents(
        spark,
        [
            make_document(n, "a b", source=source)
            for n, source in enumerate(["in", "zero", "unnamed"])
        ],
    )
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [
            {"source": "in", "weight": 1},
            {"source": "zero", "weight": 0},
            {"source": "x"},
        ],
    )
    mix = plan_mix(Census.of(docs), weights, budgets=[10])
    assert collect_multiset(mix.apply(docs, 10), "source") == {("in",): 3}
    with pytest.raises(ValueError, match="planned for"):
        mix.apply(docs, 1)


def test_handles_edge_case_rows_and_empty_corpus(awkward, no_documents):
    mix = queries.plan_standard_mix(awkward)
    allocation = collect_dicts(mix.allocation())
    mixed_docs = mix.apply(awkward)
    assert_matches_standard_weights(allocation, make_edge_case_rows())
    assert collect_multiset(mixed_docs, "doc_id") == Counter(
        (row["doc_id"],) for row in allocation for _ in range(row["copies"])
    )
    assert mixed_docs.columns == awkward.columns and set(
        collect_multiset(mixed_docs)
    ) <= set(collect_multiset(awkward))
    assert collect_multiset(
        queries.plan_standard_mix(awkward.repartition(2)).apply(awkward)
    ) == collect_multiset(mixed_docs)
    assert queries.plan_standard_mix(no_documents).apply(no_documents).count() == 0
