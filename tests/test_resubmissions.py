"""Tests for resubmission matching against a brute-force pairwise comparison."""

import random
from collections import Counter

from tests.support import timestamp_at, collect_multiset, make_df
from vigilake.operators.resubmissions import find_resubmissions
from vigilake.schema import FIELDS, PROCESSED_COLUMNS


def test_resubmissions_match_brute_force_comparison(spark, like_a_cluster):
    rng = random.Random(1)

    def generate_rows(count: int) -> list[tuple]:
        """Generate rows with few distinct values and dates, so duplicates, ties and long histories are common."""
        values = ["a", "b", "", None]
        weights = [20, 3, 1, 1]
        return [
            (
                *rng.choices(values, weights, k=len(FIELDS)),
                timestamp_at(days=rng.randrange(60)),
            )
            for _ in range(count)
        ]

    def count_matching_fields(left: tuple, right: tuple) -> int:
        return sum(a is not None and a == b for a, b in zip(left[:-1], right[:-1]))

    quarantined = generate_rows(300)
    accepted = generate_rows(300)
    expected = Counter()
    for row in quarantined:
        if matches := [
            other
            for other in accepted
            if other[-1] > row[-1] and count_matching_fields(row, other) == 5
        ]:
            expected[
                (
                    *row,
                    len({other[:-1] for other in matches}),
                    min(other[-1] for other in matches),
                )
            ] += 1

    def make_history_df(records: list[tuple]):
        return make_df(
            spark,
            "processed_history",
            [dict(zip(PROCESSED_COLUMNS, values)) for values in records],
        )

    assert (
        collect_multiset(
            find_resubmissions(make_history_df(quarantined), make_history_df(accepted))
        )
        == expected
    )
