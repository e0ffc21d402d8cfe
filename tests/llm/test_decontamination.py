"""Test the index against brute-force BM25 scoring, and leak detection on injected benchmark items."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    BENCHMARK_SCHEMA,
    make_edge_case_rows,
    collect_by_doc_id,
    make_corpus_df,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import collect_multiset, make_df
from vigilake.llm import decontamination, queries
from vigilake.llm.bm25 import K1, B, Bm25Index
from vigilake.llm.decontamination import drop_contaminated, find_leaks

BENCHMARK_TEXTS = [
    generate_text(100 + i, length)
    for i, length in enumerate([15, 30, 64, 200, *[25] * 30])
]


def make_benchmark_df(spark, texts=BENCHMARK_TEXTS):
    return make_df(
        spark,
        BENCHMARK_SCHEMA,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)],
    )


def collect_leaked_item_ids(leaks_df) -> dict[int, list[str]]:
    return {
        doc_id: [leak["item_id"] for leak in row["leaks"]]
        for doc_id, row in collect_by_doc_id(leaks_df).items()
        if row["leaks"]
    }


@pytest.mark.parametrize("least_share", [0.2, 0.5, 1.0])
def test_wand_matches_brute_force_scoring(least_share):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 40)).astype(np.uint64) for _ in range(150)]
    query_terms = [
        set(rng.zipf(1.3, rng.integers(0, 120)).tolist()) for _ in range(1100)
    ] + [set(entries[7].tolist())]

    doc_freqs = Counter(term for entry in entries for term in set(entry.tolist()))
    avg_length = np.mean([len(entry) for entry in entries])
    expected_scores = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(1 + (150 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (
                term_freq
                * (K1 + 1)
                / (term_freq + K1 * (1 - B + B * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry.tolist()).items()
        }
        for query_id, terms in enumerate(query_terms):
            expected_scores[query_id, entry_id] = sum(
                w for term, w in weights.items() if term in terms
            ) / sum(weights.values())

    index = Bm25Index.of(entries)
    query_ids, hashes = np.array(
        [
            (query_id, term)
            for query_id, terms in enumerate(query_terms)
            for term in terms
        ]
    ).T
    terms = index.term_numbers(hashes.astype(np.uint64))
    hit_query_ids, hit_entry_ids, hit_scores = index.search(
        query_ids[terms >= 0], terms[terms >= 0], least_share
    )
    actual_scores = dict(
        zip(zip(hit_query_ids.tolist(), hit_entry_ids.tolist()), hit_scores)
    )

    # Weights are rounded up, which may cause false positives just below the threshold but never false negatives.
    assert {
        pair for pair, score in expected_scores.items() if score >= least_share
    } <= actual_scores.keys()
    assert all(
        score >= least_share and score == pytest.approx(expected_scores[pair], abs=1e-3)
        for pair, score in actual_scores.items()
    )
    assert len(actual_scores) == len(hit_query_ids) and (1100, 7) in actual_scores


def test_detects_item_at_any_offset(spark):
    texts = [
        f"{generate_text(1000 + offset, offset)} {BENCHMARK_TEXTS[2]} {generate_text(1, offset % 3 * 150)}"
        for offset in range(0, 460, 7)
    ]
    assert collect_leaked_item_ids(
        find_leaks(make_corpus_df(spark, texts), make_benchmark_df(spark))
    ) == dict.fromkeys(range(len(texts)), ["2"])


def test_detects_reformatted_and_edited_items_but_not_shuffled_ones(spark):
    edited_words = split_words(BENCHMARK_TEXTS[1])
    edited_words[7] = edited_words[22] = "changed"
    texts = [
        f"{generate_text(1, 90)} {'!!\n'.join(split_words(BENCHMARK_TEXTS[0].upper()))} {generate_text(2, 9000)} “{BENCHMARK_TEXTS[3]}”",
        " ".join(edited_words),
        " ".join(sorted(split_words(BENCHMARK_TEXTS[1]))),
        f"{generate_text(3, 100)} {' '.join(split_words(BENCHMARK_TEXTS[1])[:8])}",
        generate_text(4, 5000),
    ]
    assert collect_leaked_item_ids(
        find_leaks(make_corpus_df(spark, texts), make_benchmark_df(spark))
    ) == {0: ["0", "3"], 1: ["1"]}


def test_question_and_answer_overlap_are_computed_separately(spark):
    # A synthetic benchmark question.
    question = "Which river runs through the old capital of the northern province?"
    answer = "The Blue Alder"
    item = {"item_id": "q", "question": question, "answer": answer}
    benchmark_df = make_df(
        spark, "item_id string, question string, answer string", [item]
    )
    results = collect_by_doc_id(
        find_leaks(
            make_corpus_df(
                spark, [f"{question} {answer}.", f"{question} Nobody knows.", answer]
            ),
            benchmark_df,
        )
    )
    overlaps = [
        [
            (leak["question_overlap"], leak["answer_overlap"])
            for leak in results[n]["leaks"]
        ]
        for n in range(3)
    ]
    assert overlaps == [[(1.0, 1.0)], [(1.0, 0.0)], []]


def test_benchmark_over_index_size_limit_uses_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_INDEX_BYTES", 3000)
    docs = make_corpus_df(
        spark,
        [
            *BENCHMARK_TEXTS,
            f"{BENCHMARK_TEXTS[4]} {BENCHMARK_TEXTS[5]} {BENCHMARK_TEXTS[6]}",
            generate_text(1, 300),
        ],
    )
    expected = {i: [str(i)] for i in range(len(BENCHMARK_TEXTS))} | {
        len(BENCHMARK_TEXTS): ["4", "5", "6"]
    }
    assert (
        collect_leaked_item_ids(find_leaks(docs, make_benchmark_df(spark))) == expected
    )
    assert collect_multiset(
        drop_contaminated(docs, make_benchmark_df(spark)), "doc_id"
    ) == {(len(BENCHMARK_TEXTS) + 1,): 1}


def test_query_flags_contaminated_documents_without_shuffle(spark, sample_tables):
    item_texts = [
        item["text"].lower() for item in read_parquet_rows(sample_tables, "benchmark")
    ]
    contaminated_ids = {
        row["doc_id"]
        for row in read_parquet_rows(sample_tables)
        if any(text in row["text"].lower() for text in item_texts)
    }
    result = queries.benchmark_leaks(spark, sample_tables)
    assert set(collect_leaked_item_ids(result)) == contaminated_ids != set()
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_case_rows_and_items(spark, awkward):
    excerpt = " ".join(split_words(generate_text(10, 70))[20:50])
    benchmark_df = make_benchmark_df(spark, [None, "", "One", excerpt]).union(
        make_benchmark_df(spark, [None, "", "?", excerpt])
    )
    actual = collect_multiset(
        find_leaks(awkward, benchmark_df), "doc_id", "contaminated", "n_leaks"
    )
    assert actual == Counter(
        (row["doc_id"], row["doc_id"] == 10, int(row["doc_id"] == 10))
        for row in make_edge_case_rows()
    )
    assert collect_multiset(
        drop_contaminated(awkward, benchmark_df)
    ) == collect_multiset(awkward.filter("doc_id IS DISTINCT FROM 10"))


def test_handles_empty_benchmark_and_empty_corpus(spark, no_documents):
    assert collect_multiset(
        find_leaks(
            make_corpus_df(spark, BENCHMARK_TEXTS[:1]), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == {(False,): 1}
    assert find_leaks(no_documents, make_benchmark_df(spark)).collect() == []
