"""Test the license scan against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from tests.llm.support import (
    make_edge_case_rows,
    collect_by_doc_id,
    make_corpus_df,
    get_physical_plan,
    generate_text,
    uses_python_workers,
)
from tests.support import collect_multiset
from vigilake.llm import queries
from vigilake.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from vigilake.llm.licenses import scan_licenses


def normalise_words(text: str) -> list[str]:
    return re.findall(
        r"[^\W_]+", text.lower().replace("licence", "license").replace("https", "http")
    )


def dice_coefficient(*passages: str) -> float:
    left_bigrams, right_bigrams = (
        set(pairwise(normalise_words(passage))) for passage in passages
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def closest(text: str) -> tuple[float, str]:
    scores = (
        (dice_coefficient(text, template.text), template.license)
        for template in STANDARD_TEMPLATES
    )
    return min(scores, key=lambda score: (-score[0], score[1]))


def get_best_passage_match(result: dict) -> tuple[float | None, str | None]:
    passage_matches = (
        (match["dice"], match["license"])
        for match in result["matches"]
        if not match["embedded"]
    )
    return next(passage_matches, (None, None))


@pytest.mark.parametrize("least_dice", [0.8, 0.55])
def test_candidate_filters_have_no_false_negatives(spark, least_dice):
    rng, texts = random.Random(0), []
    for template in rng.choices(STANDARD_TEMPLATES, k=150) + list(
        STANDARD_TEMPLATES[-36:]
    ):
        # Deliberately corrupt each notice by dropping some words and appending others.
        sampled_words = [
            word for word in normalise_words(template.text) if rng.random() > 0.1
        ]
        texts.append(
            " ".join(
                [
                    *sampled_words,
                    generate_text(len(texts), rng.randint(0, len(sampled_words) // 2)),
                ]
            )
        )

    results = collect_by_doc_id(
        scan_licenses(make_corpus_df(spark, texts), least_dice=least_dice)
    )
    expected = [
        best if best[0] >= least_dice else (None, None) for best in map(closest, texts)
    ]
    assert [
        get_best_passage_match(results[doc_id]) for doc_id in range(len(texts))
    ] == expected
    assert 10 < expected.count((None, None)) < 150

    embedded_matches = [
        match
        for result in results.values()
        for match in result["matches"]
        if match["embedded"]
    ]
    assert embedded_matches
    for match in embedded_matches:
        template_scores = [
            dice_coefficient(match["passage"], t.text)
            for t in STANDARD_TEMPLATES
            if t.license == match["license"]
        ]
        assert match["dice"] in template_scores and match["dice"] >= least_dice
    for result in results.values():
        best = min(
            ((-match["dice"], match["license"]) for match in result["matches"]),
            default=None,
        )
        assert best == (result["license"] and (-result["dice"], result["license"]))


def test_detects_every_template_mid_sentence(spark):
    texts = [
        f"{generate_text(1, 400)} {' '.join(normalise_words(t.text))} {generate_text(2, 400)}"
        for t in STANDARD_TEMPLATES
    ]
    actual = collect_multiset(
        scan_licenses(make_corpus_df(spark, texts)), "doc_id", "licenses", "dice"
    )
    assert actual == {
        (doc_id, (template.license,), 1.0): 1
        for doc_id, template in enumerate(STANDARD_TEMPLATES)
    }


def test_distinguishes_similar_licenses_in_embedded_notices(spark):
    full_bsd = max(
        (t.text for t in STANDARD_TEMPLATES if t.license == "BSD-3-Clause"), key=len
    )
    reworded_bsd = " ".join(
        normalise_words(full_bsd.replace("the copyright holder", "Nobody Ltd"))
    )
    expected = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": (
            "MIT",
        ),
        "Copyright 2020 Nobody and the other authors, all rights reserved": (
            "LicenseRef-All-Rights-Reserved",
        ),
        "Our code is released under the ISC\nlicense and our data distributed under CC BY-SA 4.0 for now": (
            "CC-BY-SA-4.0",
            "ISC",
        ),
        f"{generate_text(1, 30)} this work is hereby licensed under the GNU General Public License, version 3": (
            "GPL-3.0",
        ),
        "int x; // SPDX-License-Identifier: Apache-2.0 as agreed with all of the authors": (
            "Apache-2.0",
        ),
        f"{generate_text(2, 500)} {reworded_bsd} {generate_text(3, 500)}": (
            "BSD-3-Clause",
        ),
        "and it is licensed under the MIT license " * 200: ("MIT",),
        "The bar is licensed under the laws of the state, and the general public may come": (),
    }
    results = collect_by_doc_id(scan_licenses(make_corpus_df(spark, list(expected))))
    assert [
        tuple(results[doc_id]["licenses"]) for doc_id in range(len(expected))
    ] == list(expected.values())
    assert [match["passage"] for match in results[0]["matches"]] == [
        "licensed under the mit license"
    ]


def test_detects_notices_as_sentences_lines_comment_blocks_and_full_texts(spark):
    full_mit = max((t.text for t in STANDARD_TEMPLATES if t.license == "MIT"), key=len)
    gpl_header = max(
        (t.text for t in STANDARD_TEMPLATES if t.license == "GPL-2.0"), key=len
    )
    comment = textwrap.indent(textwrap.fill(" ".join(gpl_header.split()), 40), " * ")
    texts = [
        f"{generate_text(1, 300)}. RELEASED under the MIT licence! {generate_text(2, 300)}",
        f"{generate_text(3, 50)}\r\nLicensed under CC BY-NC 4.0.\r\n{generate_text(4, 50)}\nAll rights reserved.",
        f"/* {generate_text(5, 40)}\n *\n{comment}\n */\n{generate_text(6, 200)}",
        f"Copyright (c) 2020 Nobody\n\n{full_mit}",
        f"The shop is licensed to sell wine, and all its tables are reserved. {generate_text(7, 20)}",
    ]
    assert collect_multiset(
        scan_licenses(make_corpus_df(spark, texts)), "doc_id", "licenses"
    ) == {
        (0, ("MIT",)): 1,
        (1, ("CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved")): 1,
        (2, ("GPL-2.0",)): 1,
        (3, ("MIT",)): 1,
        (4, ()): 1,
    }


def test_breaks_ties_by_license_name(spark):
    templates = [
        LicenseTemplate("B", "use it as you like"),
        LicenseTemplate("A", "Use it as you like."),
        LicenseTemplate("C", "word"),
    ]
    assert collect_multiset(
        scan_licenses(make_corpus_df(spark, ["use it as you like"]), templates),
        "license",
        "dice",
    ) == {("A", 1.0): 1}


def test_query_avoids_shuffles_and_python_workers(spark, sample_tables):
    result = queries.license_notices(spark, sample_tables)
    assert "Exchange" not in get_physical_plan(result) and not uses_python_workers(
        result
    )
    assert 0 < result.filter("license IS NOT NULL").count() < 30


def test_handles_edge_case_rows_and_empty_corpus(awkward, no_documents):
    assert collect_multiset(scan_licenses(awkward), "license", "dice", "licenses") == {
        (None, None, ()): len(make_edge_case_rows())
    }
    assert scan_licenses(no_documents).count() == 0
