"""Test the GRU and the document scores against reference implementations."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    ascii_lower,
    make_edge_case_rows,
    collect_by_doc_id,
    make_corpus_df,
    read_parquet_rows,
    split_words,
)
from tests.support import collect_dicts
from vigilake.llm import language_model, queries
from vigilake.llm.corpus import in_fold
from vigilake.llm.gru import END_TOKEN_ID, PAD_TOKEN_ID, Network
from vigilake.llm.language_model import TrainingConfig, score_documents

CLASS_BOUNDS = np.array([0, 1, 4, 8, 9])


@pytest.fixture
def network() -> Network:
    untrained = Network.untrained(np.ones(9), CLASS_BOUNDS, width=5, window=4, seed=0)
    return replace(
        untrained,
        parameters=np.random.default_rng(1).normal(0, 0.7, len(untrained.parameters)),
    )


def reference_log_probability(network: Network, token_ids: list[int]) -> float:
    weights = network.views(network.parameters)
    state = np.zeros(network.width)
    log_prob = 0.0
    for previous_id, token_id in zip([END_TOKEN_ID, *token_ids], token_ids):
        input_proj = (
            weights.embedding[previous_id] @ weights.from_input
            + weights.gate_bias[:, 0]
        )
        hidden_proj = state @ weights.from_state
        update, reset = 1 / (1 + np.exp(-(input_proj[:2] + hidden_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )

        class_id = np.searchsorted(CLASS_BOUNDS, token_id, side="right") - 1
        exp_class_logits = np.exp(weights.to_class @ state + weights.class_bias[:, 0])
        exp_token_logits = np.exp(weights.to_symbol @ state + weights.symbol_bias[:, 0])
        in_class_sum = exp_token_logits[
            CLASS_BOUNDS[class_id] : CLASS_BOUNDS[class_id + 1]
        ].sum()
        log_prob += math.log(
            exp_class_logits[class_id]
            / exp_class_logits.sum()
            * exp_token_logits[token_id]
            / in_class_sum
        )
    return log_prob


def assert_counts_are_exact(scored: list[dict], rows: list[dict]) -> None:
    def tokenise(row):
        return [*split_words(ascii_lower(row["text"])), None]

    def is_held_out(row):
        return (
            row["doc_id"] is not None
            and zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0
        )

    counts = Counter(
        token for row in rows if not is_held_out(row) for token in tokenise(row)
    )
    total = counts.total()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert Counter(row["doc_id"] for row in scored) == Counter(
        row["doc_id"] for row in rows
    )
    for result in scored:
        tokens = tokenise(rows_by_id[result["doc_id"]])
        expected_base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        assert result["held_out"] == is_held_out(result)
        assert (result["n_tokens"], result["train_tokens"]) == (len(tokens), total)
        assert result["n_known"] == sum(token in counts for token in tokens)
        assert result["base_score"] == pytest.approx(expected_base_score, rel=1e-9)
        assert -math.inf < result["score"] < 0


def test_state_is_carried_across_windows_but_not_across_documents(network):
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(1, 9), k=length), END_TOKEN_ID]
        for length in (0, 1, 3, 4, 5, 37, 9, 0, 21, 30)
    ]
    scores = network.log_likelihoods(
        np.concatenate(sequences).astype(np.uint16), np.array(list(map(len, sequences)))
    )
    assert scores == pytest.approx(
        [reference_log_probability(network, sequence) for sequence in sequences]
    )


def test_factored_softmax_sums_to_one(network):
    next_log_probs = [
        reference_log_probability(network, [3, 5, token_id])
        - reference_log_probability(network, [3, 5])
        for token_id in range(9)
    ]
    assert np.exp(next_log_probs).sum() == pytest.approx(1)


def test_gradients_agree_with_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(0, 9, (2, 4, 6)).astype(np.uint16)
    targets[-1, 0], state = PAD_TOKEN_ID, rng.normal(size=(6, 5))

    def loss(delta):
        return replace(
            network, parameters=network.parameters + delta
        ).loss_and_gradient(inputs, targets, state)[0]

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.parameters))
    ]
    assert network.loss_and_gradient(inputs, targets, state)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_tables):
    scored = collect_dicts(queries.language_model_scores(spark, sample_tables))
    assert_counts_are_exact(scored, read_parquet_rows(sample_tables))
    held_out = [row for row in scored if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_word_order_is_learned(spark):
    cycle = "one two three four five six seven".split() * 30
    texts = [
        " ".join(cycle),
        " ".join(random.Random(0).sample(cycle, len(cycle))),
        *[" ".join(cycle)] * 60,
    ]
    scored = collect_by_doc_id(
        score_documents(
            make_corpus_df(spark, texts),
            col("doc_id") < 2,
            TrainingConfig(rounds=2, learning_rate=0.03),
        )
    )
    assert scored[0]["base_score"] == pytest.approx(scored[1]["base_score"])
    assert scored[0]["perplexity"] < 2 < 7 < scored[1]["perplexity"]


def test_untrained_model_matches_unigram_baseline_in_every_frequency_band(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(language_model, "LEXICON_RARITY", 5000)
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    zero_lr_config = TrainingConfig(20, 4, rounds=1, learning_rate=0)
    scored = collect_dicts(score_documents(docs, in_fold(0, 10), zero_lr_config))
    assert_counts_are_exact(scored, read_parquet_rows(sample_tables))
    assert [row["score"] for row in scored] == pytest.approx(
        [row["base_score"] for row in scored], rel=1e-5
    )


def test_handles_edge_case_rows(awkward):
    assert_counts_are_exact(
        collect_dicts(
            score_documents(awkward, in_fold(0, 10), TrainingConfig(rounds=2))
        ),
        make_edge_case_rows(),
    )


def test_handles_empty_training_set(spark, no_documents):
    (row,) = collect_dicts(
        score_documents(
            make_corpus_df(spark, ["a b"]), lit(True), TrainingConfig(rounds=1)
        )
    )
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert row["base_score"] == pytest.approx(0) and row["score"] < 0
    assert (
        score_documents(no_documents, lit(False), TrainingConfig(rounds=1)).count() == 0
    )
