"""Tests that compare spelling clusters and frequent term sets with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tests.support import collect_multiset, collect_dicts, make_df, make_record
from vigilake.operators.terms import find_frequent_term_sets, map_preferred_spellings


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_clusters_match_pairwise_comparison(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab😷", k=rng.randint(4, 7))) for _ in range(250)]
    texts += ["x" * 59, "x" * 60, "x" * 61, "vwxyz", "wvxyz", "Éclat", "éclat"]
    counts = Counter(texts)

    clusters = {text: {text} for text in counts}
    for left, right in combinations(
        [text for text in counts if 5 <= len(text) <= 60], 2
    ):
        if is_one_edit_apart(left, right):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))

    records_df = make_df(
        spark,
        "processed_history",
        [make_record(adverse_event=f" {text.replace('a', 'A')}") for text in texts],
    )
    assert set(collect_multiset(map_preferred_spellings(records_df))) == {
        (
            text,
            counts[text],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for text, cluster in clusters.items()
    }


def test_frequent_term_sets_match_brute_force_counts(spark, like_a_cluster):
    rng = random.Random(1)
    terms = ["Rash", "rash", "Rash ", "Übelkeit", "😷", "\ufffd", "a,b"]
    rows = [
        make_record(
            study_id=rng.choice(["47", "0047"]),
            subject_id=f"SUB-{rng.randrange(150)}",
            adverse_event=term,
        )
        for term in rng.choices(terms, weights=[9, 7, 6, 5, 3, 2, 1], k=1400)
    ]
    placeholder_subject_terms = [
        *terms,
        *(f"Term {i}" for i in range(3000)),
        *["Only here"] * 50,
    ]
    rows += [
        make_record(subject_id="SUB-00000", adverse_event=term)
        for term in placeholder_subject_terms
    ]

    terms_by_subject = defaultdict(set)
    for row in rows:
        terms_by_subject[row["study_id"], row["subject_id"]].add(row["adverse_event"])
    subsets = (
        subset
        for size in range(2, len(terms) + 1)
        for subset in combinations(sorted(terms), size)
    )
    support_counts = {
        subset: sum(
            term_set.issuperset(subset) for term_set in terms_by_subject.values()
        )
        for subset in subsets
    }
    expected = {
        subset: count
        for subset, count in support_counts.items()
        if count * 20 >= len(terms_by_subject)
    }

    actual = collect_dicts(
        find_frequent_term_sets(make_df(spark, "processed_history", rows), one_in=20)
    )
    assert {tuple(row["terms"]): row["subject_count"] for row in actual} == expected
    assert len(actual) == len(expected) and max(row["set_size"] for row in actual) >= 4
    assert all(
        row["support"] == row["subject_count"] / len(terms_by_subject) for row in actual
    )
