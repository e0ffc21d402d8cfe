"""Tests for identifier detection against reference regexes, and for disclosive term detection on synthetic cases.

All names, addresses and numbers in this module are fictitious.
"""

import hashlib
import math
import re
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_edge_case_rows,
    collect_by_doc_id,
    make_corpus_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_multiset, collect_dicts, make_df
from vigilake.llm import queries, sanitisation
from vigilake.llm.identifiers import find_identifiers
from vigilake.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosive_terms,
    sanitise,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+ ()é07",
    "255",
    "256",
    "1.2.",
    "0000",
    "x@y.z",
    "+1 555",
    "4111 1111 ",
    "11111111",
]
BACKGROUND_TEXTS = [generate_text(seed, 400) for seed in range(20)]


def reference_identifier_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[0::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (k, *m.span())
        for k, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(k, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def embed_in_random_text(seed: int, phrase: str) -> str:
    """Surround the phrase with common words that vary by seed."""
    common_words = [word for word in BACKGROUND_TEXTS[seed].split() if len(word) == 2]
    return " ".join([*common_words[:12], phrase, *common_words[12:24]])


@settings(database=None, deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@example(
    "a@b.c_d@e.f 999.1.2.3.4 1.2.3.4.5.6.7.8 0001.2.3.4 +4111 1111 1117 +1 (555) 010-9999. 4111-1111-1111-1111"
)
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == reference_identifier_spans(text)


def test_find_identifiers_scans_long_runs_in_linear_time():
    text = f"{'a' * 10**6} {'7' * 10**6}.1.1.1 +{'1 ' * 10**5}; me@example.org"
    assert find_identifiers(text) == [("email", len(text) - 14, len(text))]


@pytest.mark.parametrize("broadcast_bytes", [sanitisation.MOST_BROADCAST_BYTES, 0])
def test_redacts_disclosive_terms_across_corpus(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sanitisation, "MOST_BROADCAST_BYTES", broadcast_bytes)
    pii_texts = [
        embed_in_random_text(seed, "Dr Zyxwell of Kalovia, ZW@example.org")
        for seed in range(5)
    ]
    other_texts = ["\U0001f600 Ask Dr ZYXWELL.", "dr of " * 60]
    result = collect_by_doc_id(
        sanitise(make_corpus_df(spark, pii_texts + other_texts + BACKGROUND_TEXTS))
    )

    assert result[0]["text"] == embed_in_random_text(0, "Dr [REMOVED] of kal*, [EMAIL]")
    assert [span["kind"] for span in result[0]["spans"]] == [
        "removed",
        "generalised",
        "email",
    ]
    assert result[5]["spans"] == [{"kind": "removed", "start": 9, "end": 16}]
    assert [result[doc_id]["text"] for doc_id in range(6, 27)] == other_texts[
        1:
    ] + BACKGROUND_TEXTS


def test_disclosure_is_mutual_information_over_information_content(spark):
    phones = ["+1 555 010 9999", "+1 (555) 010-9999"] * 2
    texts = [
        *(
            embed_in_random_text(seed, f"Zyxwell {phone}")
            for seed, phone in enumerate(phones)
        ),
        "Zyxwell",
        *BACKGROUND_TEXTS,
    ]
    n_total = sum(len(re.findall(r"\w+", text)) for text in texts)
    n_context = 4 * 20
    information_content = -math.log2(n_context / n_total)
    pmi = math.log2((4 / n_total) / (n_context / n_total * 5 / n_total))
    assert collect_dicts(find_disclosive_terms(make_corpus_df(spark, texts))) == [
        {
            "term": "zyxwell",
            "disclosure": pytest.approx(pmi / information_content),
            "replacement": None,
        }
    ]


def test_duplicate_passages_do_not_make_terms_disclosive(spark):
    duplicates = [embed_in_random_text(0, "Zyxwell at 10.0.0.7")] * 9
    assert collect_by_doc_id(
        sanitise(make_corpus_df(spark, duplicates + BACKGROUND_TEXTS))
    )[0]["text"] == embed_in_random_text(0, "Zyxwell at [IP]")


def test_masks_protected_terms_and_generalises_with_taxonomy(spark):
    texts = [
        embed_in_random_text(seed, "Blotchpox needs curezol") for seed in range(4)
    ] + ["needs aspirin " * 80, *BACKGROUND_TEXTS]
    taxonomy_rows = [
        {"term": term, "broader": "a drug"} for term in ("Curezol", "aspirin")
    ]
    taxonomy_df = make_df(spark, "term string, broader string", taxonomy_rows)
    result_df = sanitise(
        make_corpus_df(spark, texts), SanitisationPolicy(("BLOTCHPOX",)), taxonomy_df
    )
    assert collect_by_doc_id(result_df)[1]["text"] == embed_in_random_text(
        1, "[PROTECTED] needs a drug"
    )


def test_overlapping_identifiers_are_all_listed_and_masked_once(spark):
    (row,) = collect_dicts(sanitise(make_corpus_df(spark, ["é 10.0.0.1@example.org!"])))
    assert [tuple(span.values()) for span in row["spans"]] == [
        ("email", 2, 22),
        ("ip", 2, 10),
    ]
    assert row["text"] == "é [EMAIL]!"


def test_query_returns_spans_with_checksum_and_counts(spark, sample_tables):
    results = collect_by_doc_id(queries.personal_data_spans(spark, sample_tables))
    assert any(result["spans"] for result in results.values())
    for row in read_parquet_rows(sample_tables):
        result, spans = results[row["doc_id"]], reference_identifier_spans(row["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            result["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in result["spans"].split(",")
            if span.startswith(tuple(PATTERNS))
        ] == formatted_spans
        assert +Counter({kind: result[f"n_{kind}"] for kind in PATTERNS}) == Counter(
            kind for kind, *_ in spans
        )


def test_handles_edge_case_rows_and_empty_input(awkward, no_documents):
    assert collect_multiset(sanitise(awkward)) == Counter(
        (row["doc_id"], (), row["text"] or "") for row in make_edge_case_rows()
    )
    assert sanitise(no_documents).collect() == []
