"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    ascii_lower,
    make_edge_case_rows,
    make_corpus_df,
    make_document,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import collect_multiset, make_df
from vigilake.llm import queries
from vigilake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def groups(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def brute_force_duplicate_groups(rows: list[dict]) -> Counter:
    doc_fingerprints = [(row["doc_id"], reference_simhash(row["text"])) for row in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = groups(fingerprints, find_pairs_within_distance(fingerprints, 4))

    def get_canonical_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, fingerprint, get_canonical_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def to_unsigned_fingerprints(result: Counter) -> Counter:
    return Counter(
        (doc_id, fingerprint & UINT64_MASK, canonical_id)
        for doc_id, fingerprint, canonical_id in result.elements()
    )


@pytest.mark.parametrize(
    "most_bits, as_if_count, longest_list",
    [(4, 1, 4096), (4, 10**6, 16), (4, 10**12, 4096), (3, 10**8, 64)],
)
def test_connects_all_pairs_within_hamming_distance_for_any_key_length(
    spark, most_bits, as_if_count, longest_list
):
    rng, fingerprints = random.Random(most_bits), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            # Flip each bit in a different byte to minimise the number of matching bytes.
            fingerprint ^= sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), rng.randint(3, 5))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(0, 63, 4), 3)) for _ in range(150)
    }

    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [{"fingerprint": fingerprint} for fingerprint in fingerprints],
    )
    edges = collect_multiset(
        link_fingerprints(fingerprints_df, as_if_count, most_bits, longest_list)
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_distance(fingerprints, most_bits)
    )


def test_groups_chains_of_small_edits_transitively(spark, like_a_cluster):
    words, texts = split_words(generate_text(1, 1500)), []
    for step in range(30):
        words[step * 40] = f"edit{step}"
        texts.append(" ".join(words))
    texts += [texts[5].upper(), generate_text(2, 1500)]
    result = to_unsigned_fingerprints(
        collect_multiset(near_duplicate_groups(make_corpus_df(spark, texts)))
    )
    assert result == brute_force_duplicate_groups(
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    assert (
        len({canonical_id for *_, canonical_id in result})
        < 5
        < len({fingerprint for _, fingerprint, _ in result})
    )


def test_query_formats_fingerprints_as_16_hex_digits(spark, sample_tables):
    expected = {
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force_duplicate_groups(
            read_parquet_rows(sample_tables)
        )
    }
    assert collect_multiset(
        queries.near_duplicate_groups(spark, sample_tables)
    ) == Counter(expected)


def test_handles_edge_case_rows_and_empty_input(awkward, no_documents):
    assert to_unsigned_fingerprints(
        collect_multiset(near_duplicate_groups(awkward))
    ) == brute_force_duplicate_groups(make_edge_case_rows())
    assert near_duplicate_groups(no_documents).count() == 0


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        {
            (canonical_id,)
            for *_, canonical_id in brute_force_duplicate_groups(make_edge_case_rows())
        }
    )
    assert set(collect_multiset(deduplicated_df, *CONFLICTING_COLUMN_NAMES)) == set(
        collect_multiset(awkward, *CONFLICTING_COLUMN_NAMES)
    )
