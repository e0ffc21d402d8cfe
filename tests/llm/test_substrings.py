"""Tests for substring deduplication against a brute-force sliding window search."""

import random
from collections import Counter

import duckdb
import pytest

from tests.llm.support import (
    make_edge_case_rows,
    make_corpus_df,
    make_document,
    documents,
    generate_text,
    split_words,
)
from tests.support import collect_multiset
from vigilake.llm import queries
from vigilake.llm.substrings import (
    KEPT_WORDS_SQL,
    DifferenceCover,
    remove_repeated_passages,
)


def brute_force_substring_dedup(rows: list[dict], window: int = 20) -> Counter:
    seen, results = set(), {}
    words_by_doc_id = {row["doc_id"]: split_words(row["text"]) for row in rows}
    for doc_id in sorted(words_by_doc_id, key=lambda doc_id: (doc_id is None, doc_id)):
        words, removed_positions = words_by_doc_id[doc_id], set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduplicated_text,
        )
    return Counter(results[row["doc_id"]] for row in rows)


def make_documents(texts: list[str]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def test_detects_window_length_duplicate_at_every_offset_pair(spark):
    texts = []
    for pair_index in range(13 * 13):
        passage = [f"p{pair_index}w{position}" for position in range(20)]
        for offset in divmod(pair_index, 13):
            texts.append(
                " ".join(
                    [
                        *(f"d{len(texts)}w{position}" for position in range(offset)),
                        *passage,
                    ]
                )
            )
    assert collect_multiset(
        remove_repeated_passages(make_corpus_df(spark, texts)), "n_removed"
    ) == {(0,): 169, (20,): 169}


def test_keeps_matches_shorter_than_window_and_removes_longer_matches_between_later_copies(
    spark,
):
    shared_text = generate_text(1, 19)
    suffix = generate_text(2, 5, "bb")
    texts = [
        f"{shared_text} alone",
        f"x {shared_text} {suffix}",
        f"y z\n{shared_text}\t{suffix}",
        "la " * 100,
    ]
    result = collect_multiset(remove_repeated_passages(make_corpus_df(spark, texts)))
    assert result == brute_force_substring_dedup(make_documents(texts))
    assert [n_removed for _, _, n_removed, _ in sorted(result)] == [0, 0, 24, 99]


@pytest.mark.parametrize(
    "window, cover", [(20, DifferenceCover()), (9, DifferenceCover(7, (0, 1, 3)))]
)
def test_matches_brute_force_on_randomly_spliced_texts(
    spark, like_a_cluster, window, cover
):
    rng = random.Random(window)
    word_pool = split_words(generate_text(3, 400))
    spliced_texts = [
        " ".join(
            word
            for start in rng.sample(range(380), 4)
            for word in word_pool[start : start + rng.randint(1, 45)]
        )
        for _ in range(40)
    ]
    texts = spliced_texts + [" ".join(rng.choices("ab", k=300)) for _ in range(10)]
    result_df = remove_repeated_passages(make_corpus_df(spark, texts), window, cover)
    assert collect_multiset(result_df) == brute_force_substring_dedup(
        make_documents(texts), window
    )


def test_query_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'"
        )
        expected = Counter(conn.sql(KEPT_WORDS_SQL).fetchall())
    assert (
        collect_multiset(queries.repeated_passage_removal(spark, sample_tables))
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(awkward, no_documents):
    assert collect_multiset(
        remove_repeated_passages(awkward)
    ) == brute_force_substring_dedup(make_edge_case_rows())
    assert remove_repeated_passages(no_documents).count() == 0


def test_keeps_one_copy_of_passage_when_doc_ids_are_duplicated(spark):
    rows = [
        make_document(1, f"{prefix} {generate_text(1, 30)}")
        for prefix in ("first", "second")
    ]
    assert collect_multiset(
        remove_repeated_passages(documents(spark, rows)), "n_removed"
    ) == {(0,): 1, (30,): 1}


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="not a difference cover"):
        DifferenceCover(13, (0, 1, 2, 3))
