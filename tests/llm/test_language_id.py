"""Test the language classifier on unseen documents."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from tests.llm.support import (
    SYLLABLES,
    make_edge_case_rows,
    collect_by_doc_id,
    make_corpus_df,
    make_document,
    documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_multiset, get_data_dir, collect_dicts
from vigilake.llm import queries
from vigilake.llm.corpus import in_fold
from vigilake.llm.language_id import (
    LanguageClassifier,
    TrainingConfig,
    fit_classifier,
    count_ngrams,
)

LANGUAGES = list(SYLLABLES)


def make_labelled_docs(doc_ids: range, wrong_every: int | None = None) -> list[dict]:
    rows = []
    for doc_id in doc_ids:
        is_mislabelled = wrong_every is not None and doc_id % wrong_every == 0
        text = generate_text(doc_id, 3 + doc_id % 40, LANGUAGES[doc_id % 3])
        rows.append(
            make_document(doc_id, text, lang=LANGUAGES[(doc_id + is_mislabelled) % 3])
        )
    return rows


@pytest.fixture(scope="module")
def classifier(spark) -> LanguageClassifier:
    return fit_classifier(documents(spark, make_labelled_docs(range(240))))


def test_ngrams_do_not_cross_word_or_document_boundaries():
    rows, columns, counts = count_ngrams(pa.array(["Abé, abé!", "", "abé"]))
    expected = Counter(
        " abé "[start:end]
        for end in range(2, 6)
        for start in range(max(end - 4, 0), end)
    )
    assert Counter(rows.tolist()) == {0: len(expected), 2: len(expected)}
    assert columns[rows == 0].tolist() == columns[rows == 2].tolist()
    assert counts.tolist() == [2] * len(expected) + [1] * len(expected)


def test_classifies_held_out_documents_accurately(spark):
    data_dir = get_data_dir("sf0.01")
    predictions = collect_by_doc_id(queries.predicted_languages(spark, data_dir))
    held_out = [
        row
        for row in read_parquet_rows(data_dir)
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert 200 < len(held_out) < 300
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark):
    docs = documents(spark, make_labelled_docs(range(90)))
    mislabelled_docs = docs.withColumn(
        "lang", when(in_fold(*queries.LANGUAGE_HOLDOUT), "zz").otherwise(col("lang"))
    )
    expected, actual = (
        collect_multiset(queries.fit_standard_classifier(df).identify(df))
        for df in (docs, mislabelled_docs)
    )
    assert expected == actual


def test_prediction_uses_full_text(spark, classifier):
    (row,) = collect_dicts(
        classifier.identify(
            make_corpus_df(
                spark,
                [f"{generate_text(1, 20, 'aa')} {generate_text(2, 20_000, 'cc')}"],
            )
        )
    )
    assert row["lang_pred"] == "cc"


def test_digits_do_not_affect_short_text_score(spark, classifier):
    # The card number, phone number and IP address are synthetic.
    texts = [
        generate_text(1, 4, "bb"),
        f"4111111111111111 {generate_text(1, 4, 'bb')} +1 (202) 555-0147 192.0.2.17 ４７",
    ]
    predictions = collect_by_doc_id(classifier.identify(make_corpus_df(spark, texts)))
    assert (
        predictions[1]["lang_pred"] == "bb"
        and predictions[1]["score"] == predictions[0]["score"]
    )


def test_stronger_l1_penalty_increases_sparsity(spark, classifier):
    sparse_model = fit_classifier(
        documents(spark, make_labelled_docs(range(240))), TrainingConfig(l1=0.1)
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(classifier.weights) / 2
    )


def test_temperature_scaling_calibrates_confidence_on_noisy_labels(spark):
    model = fit_classifier(
        documents(spark, make_labelled_docs(range(1500), wrong_every=4)),
        TrainingConfig(epochs=6),
    )
    held_out = make_labelled_docs(range(2000, 3000), wrong_every=4)
    labels = [model.languages.index(row["lang"]) for row in held_out]

    def log_loss(candidate):
        exp_logits = np.exp(
            candidate.logits(pa.array([row["text"] for row in held_out]))
            / candidate.temperature
        )
        return -np.log(
            exp_logits[np.arange(len(labels)), labels] / exp_logits.sum(axis=1)
        ).mean()

    assert log_loss(model) < log_loss(replace(model, temperature=1.0))
    assert model.identify(documents(spark, held_out)).agg(avg("score")).first()[
        0
    ] == pytest.approx(0.75, abs=0.06)


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, classifier):
    docs = make_corpus_df(
        spark,
        [generate_text(1, 30, "bb"), "这是一种没有学过的语言", "123 !?", "", None],
    )
    assert collect_multiset(classifier.keep_identified(docs), "doc_id") == {(0,): 1}


def test_handles_edge_case_rows(awkward):
    model = fit_classifier(awkward)
    results = collect_dicts(model.identify(awkward))
    assert len(results) == len(make_edge_case_rows())
    assert {
        row["doc_id"]
        for row in results
        if (row["lang_pred"], row["score"]) == ("und", 0)
    } == {0, 1, 2, -11}
    assert {row["lang_pred"] for row in results if row["doc_id"] in (7, 8, 9)} == {"bb"}
    assert model.keep_identified(awkward).columns == awkward.columns


def test_handles_single_language_untrained_model_and_empty_corpus(spark, no_documents):
    docs = make_corpus_df(spark, ["kalo", "7"])
    assert collect_multiset(fit_classifier(docs).identify(docs)) == {
        (0, "aa", 1.0): 1,
        (1, "und", 0.0): 1,
    }
    untrained_model = fit_classifier(no_documents)
    assert collect_multiset(untrained_model.identify(docs), "lang_pred") == {
        ("und",): 2
    }
    assert collect_multiset(untrained_model.keep_identified(docs), "doc_id") == {
        (0,): 1
    }
    assert untrained_model.identify(no_documents).count() == 0
