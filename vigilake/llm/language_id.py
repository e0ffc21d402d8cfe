"""Language identification using multinomial logistic regression on TF-IDF character n-grams.

The model is trained with follow-the-regularized-leader (FTRL) and elastic-net penalties (McMahan et al., 2013), which
yields sparse weights. Probabilities are calibrated with temperature scaling (Guo et al., 2017).
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, pmod, xxhash64

from vigilake.llm.batches import (
    iter_chunks,
    run_starts,
    sum_partition_vectors,
    make_text_udf,
)
from vigilake.llm.corpus import coerce_text
from vigilake.llm.words import Words
from vigilake.sources.scratch import measured

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
MAX_LANGUAGES = 256

_NUM_FEATURES = 1 << FEATURE_BITS
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = 2.0 ** np.linspace(-3, 3, 49)
_DOCUMENTS_PER_TASK = 1000
_MINIBATCH_SIZE = 8
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Document frequencies are computed over all labeled documents. The weights are fitted on a hash-based sample of
    about `documents_per_language` documents per language, a fifth of which is held out for temperature calibration.
    `alpha` and `beta` control the per-coordinate learning rate, and `l1` and `l2` are the regularization strengths.
    """

    documents_per_language: int = 2500
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True, eq=False)
class LanguageClassifier:
    """A sparse linear classifier. `weights` has shape (languages, `active` features); all other weights are zero."""

    languages: tuple[str, ...]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and its probability as `score` for each row of `docs`, using the full text.

        Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no languages.
        Ties resolve to the language that sorts first, duplicate rows each get the same result, null ids are preserved,
        extra columns are ignored, and empty input yields no rows.
        """
        return docs.select(
            "doc_id", self.prediction(coerce_text()).alias("found")
        ).select("doc_id", "found.*")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter `docs` to rows in a known language with probability at least `min_score`, preserving all columns.

        A model with no languages cannot classify anything, so it only drops texts that have no letters.
        """
        if not self.languages:
            return docs.filter(coerce_text().rlike(r"\p{L}"))
        prediction = self.prediction(coerce_text())
        return docs.filter(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def prediction(self, text: Column) -> Column:
        """Return a struct column of `lang_pred` and `score` for a non-null text column."""
        return make_text_udf(
            self._predicted, "struct<lang_pred: string, score: double>"
        )(text)

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return logits of shape (texts, languages), before temperature scaling."""
        features = tf_idf(texts, self.idf)
        index_map = np.full(_NUM_FEATURES, -1, np.int32)
        index_map[self.active] = np.arange(len(self.active))
        columns = index_map[features.columns]
        rows, values, columns = (
            array[columns >= 0] for array in (features.rows, features.values, columns)
        )
        return np.stack(
            [
                np.bincount(rows, values * weights[columns], len(texts))
                for weights in self.weights
            ],
            axis=1,
        )

    def _predicted(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            probs = np.exp(_log_softmax(self.logits(texts) / self.temperature))
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letter], scores[has_letter] = (
                probs.argmax(axis=1)[has_letter],
                probs.max(axis=1)[has_letter],
            )
        names = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_classifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageClassifier:
    """Fit a classifier on `text` and `lang`. Rows with a null label or no letters are skipped; duplicates are kept."""
    labeled = docs.select("doc_id", col("lang").cast("string"), coerce_text())
    labeled = labeled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = dict(labeled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(counts))

    doc_freq = sum_partition_vectors(
        labeled.select("text"), _count_document_frequencies, _NUM_FEATURES
    )
    idf = (1 + np.log((1 + sum(counts.values())) / (1 + doc_freq))).astype(np.float32)
    model = LanguageClassifier(
        languages, idf, np.zeros(0, int), np.zeros((len(languages), 0), np.float32)
    )
    if len(languages) < 2:
        return model

    sample, sample_size = _sample_training_data(
        labeled, languages, counts, config.documents_per_language
    )
    # Each task sends a delta every epoch and the task count affects the model, so it depends only on the sample size.
    num_tasks = -(-sample_size // _DOCUMENTS_PER_TASK)
    train_df = sample.filter(~col("calibrates")).repartitionById(
        num_tasks, pmod(F.hash("draw"), lit(num_tasks))
    )
    weights = _fit_weights(train_df.sortWithinPartitions("draw"), model, config)
    active = np.flatnonzero(weights.any(axis=0))
    return _calibrate_temperature(
        replace(model, active=active, weights=weights[:, active]),
        sample.filter("calibrates"),
    )


def count_ngrams(texts: pa.Array) -> SparseFeatures:
    """Count hashed character n-grams per text, using lowercased words padded with a space on each side.

    Digits are excluded: they carry no language signal, but their n-grams are rare enough to dominate a short text.
    """
    words = Words.letters(texts)
    data, offsets = words.spaced()
    code_points = np.frombuffer(
        (" " * MAX_NGRAM_LENGTH + data.tobytes().decode()).encode("utf-32-le"), "<u4"
    )
    byte_bounds = offsets[words.bounds]
    lengths = np.diff(
        byte_bounds - np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), byte_bounds)
    )
    key_type = np.uint32 if len(texts) <= 1 << 32 - FEATURE_BITS else np.uint64
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=key_type) << FEATURE_BITS, lengths
    )

    keys = []
    hashes = np.zeros(len(row_prefixes), np.uint32)
    within_word = np.ones(len(row_prefixes), bool)
    for lag in range(MAX_NGRAM_LENGTH):
        chars = code_points[MAX_NGRAM_LENGTH - lag : len(code_points) - lag]
        hashes = (hashes ^ hashes >> 15 ^ chars) * _FIBONACCI_MULTIPLIER
        keys.append((row_prefixes | hashes >> 32 - FEATURE_BITS)[within_word])
        if lag:
            within_word &= chars != ord(" ")
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    distinct = keys[starts].astype(np.int64)
    return SparseFeatures(
        distinct >> FEATURE_BITS,
        distinct & _NUM_FEATURES - 1,
        np.diff(starts, append=len(keys)),
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseFeatures:
    """Compute TF-IDF features with sublinear term frequency and L2-normalized rows."""
    rows, columns, counts = count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[columns]
    return SparseFeatures(
        rows,
        columns,
        values / np.sqrt(np.bincount(rows, values * values), dtype=np.float32)[rows],
    )


def _count_document_frequencies(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    doc_freq = np.zeros(_NUM_FEATURES, np.int64)
    for chunk in iter_chunks(batches):
        doc_freq += np.bincount(
            count_ngrams(chunk["text"]).columns, minlength=_NUM_FEATURES
        )
    return doc_freq


def _sample_training_data(
    labeled: DataFrame,
    languages: tuple[str, ...],
    counts: dict[str, int],
    docs_per_language: int,
) -> tuple[DataFrame, int]:
    """Materialize a stratified sample with `label`, `text`, a pseudorandom `draw` and a `calibrates` holdout flag.

    Duplicate texts are assigned to the same split.
    """
    label = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    class_size = lit([counts[language] for language in languages])[label]
    id_hash = xxhash64("doc_id")
    can_hold_out = class_size >= 2 * _CALIBRATION_FOLDS
    is_holdout = can_hold_out & (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0)
    sampled_docs = labeled.filter(pmod(id_hash, class_size) < docs_per_language)
    examples = sampled_docs.select(
        label.alias("label"),
        "text",
        id_hash.alias("draw"),
        is_holdout.alias("calibrates"),
    )
    sample, sample_size = measured(examples, count("*"))
    return sample, max(sample_size, 1)


def _fit_weights(
    train_df: DataFrame, model: LanguageClassifier, config: TrainingConfig
) -> np.ndarray:
    """Fit weights with distributed FTRL. Each epoch, tasks start from shared state and their deltas are averaged."""
    state = np.zeros((2, len(model.languages), _NUM_FEATURES), np.float32)
    for _ in range(config.epochs):

        def compute_delta(
            batches: Iterable[pa.RecordBatch], initial_state: np.ndarray = state
        ) -> np.ndarray:
            local_state, num_docs = initial_state.copy(), 0
            for chunk in iter_chunks(batches):
                _ftrl_update(
                    local_state,
                    tf_idf(chunk["text"], model.idf),
                    chunk["label"].to_numpy(),
                    config,
                )
                num_docs += chunk.num_rows
            return num_docs * np.append(local_state - initial_state, 1.0)

        sums = sum_partition_vectors(train_df, compute_delta, state.size + 1)
        state = (state + sums[:-1].reshape(state.shape) / max(sums[-1], 1)).astype(
            np.float32
        )
    return _compute_ftrl_weights(*state, config)


def _ftrl_update(
    state: np.ndarray,
    features: SparseFeatures,
    labels: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Update the FTRL accumulators `z` (adjusted gradients) and `n` (squared gradients) in place, in minibatches."""
    for start in range(0, len(labels), _MINIBATCH_SIZE):
        batch_labels = labels[start : start + _MINIBATCH_SIZE]
        batch_slice = slice(
            *np.searchsorted(features.rows, [start, start + len(batch_labels)])
        )
        feature_ids, columns = np.unique(
            features.columns[batch_slice], return_inverse=True
        )
        matrix = np.zeros((len(batch_labels), len(feature_ids)), np.float32)
        matrix[features.rows[batch_slice] - start, columns] = features.values[
            batch_slice
        ]

        z, n = state[:, :, feature_ids]
        weights = _compute_ftrl_weights(z, n, config)
        d_logits = np.exp(_log_softmax(matrix @ weights.T))
        d_logits[np.arange(len(batch_labels)), batch_labels] -= 1
        gradient = d_logits.T @ matrix
        new_n = n + gradient * gradient
        state[0][:, feature_ids] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / config.alpha * weights
        )
        state[1][:, feature_ids] = new_n


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the weights minimizing the cumulative regularized loss. Weights with `|z| <= l1` are exactly zero."""
    soft_thresholded = z - np.clip(z, -config.l1, config.l1)
    return -soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _calibrate_temperature(
    model: LanguageClassifier, holdout_df: DataFrame
) -> LanguageClassifier:
    """Select the temperature that minimizes log loss on the holdout set."""

    def compute_losses(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(len(_TEMPERATURES))
        for chunk in iter_chunks(batches):
            log_probs = _log_softmax(
                model.logits(chunk["text"]) / _TEMPERATURES[:, None, None]
            )
            total -= log_probs[
                :, np.arange(chunk.num_rows), chunk["label"].to_numpy()
            ].sum(axis=1)
        return total

    # A weak prior prevents a small or perfectly classified holdout set from driving the temperature to an extreme.
    loss = (
        sum_partition_vectors(holdout_df, compute_losses, len(_TEMPERATURES))
        + np.log(_TEMPERATURES) ** 2 / 2
    )
    return replace(model, temperature=float(_TEMPERATURES[loss.argmin()]))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
