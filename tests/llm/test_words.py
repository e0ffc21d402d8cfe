"""Tests for vectorised tokenisation against Python string operations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from vigilake.llm.batches import iter_chunks
from vigilake.llm.words import Words

TEXTS_STRATEGY = st.lists(
    st.text(" \t\n\x0b\x1c\x00abAé —7.\U0001f600", max_size=90), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    assert words.strings().to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts().tolist() == [len(split_words(text)) for text in texts]
    assert words.joined(np.ones(len(words), bool)).to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_term_spans_match_offsets_in_original_text(texts):
    terms = Words.terms(pa.array(texts))
    expected = [
        (m[0].lower(), *m.span())
        for text in texts
        for m in regex.finditer(r"[\pL\pM\pN]+", text)
    ]
    assert list(zip(terms.strings().to_pylist(), *terms.code_point_spans())) == expected


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_splits_letter_tokens_on_digits(texts):
    expected = [
        token.lower() for text in texts for token in regex.findall(r"[\pL\pM]+", text)
    ]
    assert Words.letters(pa.array(texts)).strings().to_pylist() == expected


def test_hashes_match_if_and_only_if_words_match():
    unique_words = [
        "a" * length + suffix
        for length in range(1, 140)
        for suffix in ("", "b", "\x00")
    ]
    first_hashes, second_hashes = (
        Words.split(pa.array([" ".join(unique_words), "\n\n".join(unique_words)]))
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(first_hashes)) == len(unique_words)
    assert first_hashes.tolist() == second_hashes.tolist()


def test_iter_chunks_bounds_chunk_size_without_splitting_texts():
    texts = ["x" * length for length in (10, 5000, 0, 300, 300, 300, 300, 1)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], limit=1000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 1000 for chunk in chunks)
