"""Test handling of invalid UTF-8, which occurs in any large crawl."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    make_document,
    documents,
    generate_text,
)
from tests.support import collect_multiset, make_df
from vigilake.llm import (
    decontamination,
    language_id,
    language_model,
    quality,
    sanitisation,
    simhash,
    substrings,
)

OPERATORS = {
    "scores": lambda docs: language_model.score_documents(
        docs, lit(False), language_model.TrainingConfig(rounds=1)
    ).select("doc_id", "n_tokens", "n_known", F.round("base_score", 6)),
    "passages": substrings.remove_repeated_passages,
    "languages": lambda docs: language_id.fit_classifier(docs).identify(docs),
    "leaks": lambda docs: decontamination.find_leaks(
        docs,
        make_df(
            docs.sparkSession,
            BENCHMARK_SCHEMA,
            [{"item_id": 0, "text": generate_text(1, 30)}],
        ),
    ).drop("leaks"),
    "groups": simhash.near_duplicate_groups,
    "verdicts": lambda docs: quality.evaluate_quality(
        docs, make_df(docs.sparkSession, LABELS_SCHEMA, [])
    ),
    "masks": lambda docs: sanitisation.sanitise(docs).drop("spans"),
}


def make_docs_containing(spark, raw_bytes: bytes):
    # The email address is synthetic.
    docs = documents(
        spark,
        [
            make_document(doc_id, f"{generate_text(doc_id, 30)} nobody@example.org ")
            for doc_id in range(3)
        ],
    )
    return docs.withColumn(
        "text", concat("text", lit(raw_bytes).cast("string"), "text")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_read_as_replacement_characters(spark, name):
    # Deliberately malformed: an invalid start byte and a truncated multi-byte sequence.
    malformed = b"a\xffb \xe2\x82 "
    repaired = malformed.decode(errors="replace").encode()
    assert collect_multiset(
        OPERATORS[name](make_docs_containing(spark, malformed))
    ) == collect_multiset(OPERATORS[name](make_docs_containing(spark, repaired)))


def test_deduplication_preserves_invalid_bytes(spark):
    docs = make_docs_containing(spark, b"\xff")
    text_bytes = col("text").cast("binary")
    assert collect_multiset(
        simhash.drop_near_duplicates(docs).select(text_bytes)
    ) == collect_multiset(docs.select(text_bytes))
