"""Document-level scoring with a recurrent language model trained on the corpus.

The network predicts the most frequent words (the shortlist) individually. All other words are grouped into frequency
buckets: the network predicts the bucket, and its probability is split among its words by corpus count. The model is
therefore a normalised distribution over the full vocabulary plus an unknown token, while its size stays fixed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from vigilake.llm.batches import (
    count_words,
    map_chunks,
    iter_chunks,
    run_starts,
    sum_partition_vectors,
)
from vigilake.llm.corpus import settled, coerce_text
from vigilake.llm.gru import END_TOKEN_ID, Adam, Network
from vigilake.llm.words import Words
from vigilake.operators.skew import lookup
from vigilake.sources.scratch import materialize

SMOOTHING = 0.1

# Words of at most LEXICON_WORD_BYTES with a relative frequency of at least 1 / LEXICON_RARITY are looked up locally
# in each task. This bounds the lexicon size, in practice to about LEXICON_RARITY / 20. All other words get their
# counts from a join.
LEXICON_RARITY = 1 << 22
LEXICON_WORD_BYTES = 32

_BAND_GROWTH = 4
_ENCODE_CHUNK_BYTES = 8 << 20
_SYMBOL_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    The top `shortlist` words are predicted individually, grouped into about `classes` classes. `width` is the hidden
    state size, and backpropagation is truncated to `window` tokens. Training runs for one epoch, split into `rounds`
    rounds of doubling size.
    """

    shortlist: int = 1000
    classes: int = 24
    width: int = 16
    window: int = 32
    rounds: int = 5
    learning_rate: float = 0.01
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.shortlist <= 65_000
            or min(self.classes, self.width, self.window, self.rounds) < 1
        ):
            raise ValueError(
                "All sizes must be positive, and the shortlist can hold 65,000 words at most"
            )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The `counts` of all training words and a `lexicon` of the frequent ones, sorted by descending count."""

    counts: DataFrame
    lexicon: pa.Table
    documents: int
    tokens: int
    distinct: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Vocabulary":
        """Build a vocabulary from ASCII-lowercased word counts, including one end token per document."""
        counts = settled(
            count_words(
                docs.select(coerce_text()),
                lambda texts: _tokenize_lowercase(texts).strings(),
            )
        )
        num_words, num_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        num_docs = docs.count()
        num_tokens = (num_words or 0) + num_docs
        is_frequent = col("count") >= max(2, math.ceil(num_tokens / LEXICON_RARITY))
        lexicon = counts.filter(
            is_frequent & (octet_length("word") <= LEXICON_WORD_BYTES)
        ).toArrow()
        lexicon = lexicon.sort_by([("count", "descending"), ("word", "ascending")])
        return cls(counts, lexicon, num_docs, num_tokens, num_distinct + (num_docs > 0))

    def total_mass(self) -> float:
        """Return the total smoothed count of all tokens, including the unknown token."""
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def symbols(self, shortlist_size: int) -> np.ndarray:
        """Return the symbol ID of each lexicon word, followed by the ID shared by all other words."""
        ranks = np.arange(self.lexicon.num_rows)
        buckets = np.searchsorted(
            shortlist_size * _BAND_GROWTH ** np.arange(1, 16), ranks, side="right"
        )
        symbols = END_TOKEN_ID + 1 + np.minimum(ranks, shortlist_size) + buckets
        return np.append(symbols, symbols.max(initial=END_TOKEN_ID) + 1).astype(
            np.uint16
        )

    def masses(self, shortlist_size: int) -> np.ndarray:
        """Return the total smoothed count for each symbol."""
        counts = self.lexicon["count"].to_numpy()
        num_rare_words = self.distinct - (self.documents > 0) - len(counts)
        rare_mass = (
            self.tokens
            - self.documents
            - counts.sum()
            + SMOOTHING * (num_rare_words + 1)
        )
        masses = np.bincount(
            self.symbols(shortlist_size), np.append(counts + SMOOTHING, rare_mass)
        )
        masses[END_TOKEN_ID] = self.documents + SMOOTHING
        return masses


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the documents for which `held_out` is not true, then score every document.

    Returns one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (smoothed unigram log10 probability), `score` (model log10 probability) and
    `perplexity`. Null or empty text counts as a single end token. Text is never truncated, and the hidden state is
    carried through the whole document. Duplicate rows are each counted and scored. Without training data, every
    token is unknown; empty input returns no rows. Words with equal counts are ranked lexicographically, null IDs are
    preserved, and extra columns are ignored.
    """
    docs = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), coerce_text()
    )
    vocabulary = Vocabulary.of(docs.filter(~col("held_out")))
    encoded_df = encode(docs, vocabulary, config)
    network = train(encoded_df.filter(~col("held_out")), vocabulary, config)
    return score(encoded_df, vocabulary, network, config)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> DataFrame:
    """Materialize `doc_id`, `held_out` and `text` encoded as 16-bit `symbols`, so later passes do not reread text."""
    lexicon_words = vocabulary.lexicon["word"].combine_chunks()
    symbols = vocabulary.symbols(config.shortlist)
    log_counts = np.append(
        np.log10(vocabulary.lexicon["count"].to_numpy() + SMOOTHING), 0.0
    )

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        tokens = _tokenize_lowercase(chunk["text"])
        words = tokens.strings()
        ranks = (
            pc.index_in(words, lexicon_words).fill_null(len(lexicon_words)).to_numpy()
        )
        rare_indices = np.flatnonzero(ranks == len(lexicon_words))
        symbol_stream = np.insert(symbols[ranks], tokens.bounds[1:], END_TOKEN_ID)
        offsets = (tokens.bounds + np.arange(len(tokens.bounds))).astype(
            np.int32
        ) * symbol_stream.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(symbol_stream)]
        return {
            "doc_id": chunk["doc_id"],
            "held_out": chunk["held_out"],
            "symbols": pa.Array.from_buffers(pa.binary(), chunk.num_rows, buffers),
            "lexicon_logs": np.bincount(
                tokens.owners(), log_counts[ranks], chunk.num_rows
            ).astype(np.float64),
            "rare_words": pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, tokens.bounds), words.take(rare_indices)
            ),
        }

    schema = "doc_id bigint, held_out boolean, symbols binary, lexicon_logs double, rare_words array<string>"
    texts = docs.select(col("doc_id").cast("bigint"), "held_out", coerce_text())
    encoded_df = map_chunks(texts, encode_chunk, schema, _ENCODE_CHUNK_BYTES)
    return materialize(encoded_df.withColumn("row", monotonically_increasing_id()))


def train(
    encoded_df: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> Network:
    """Train for one epoch using local gradient descent and model averaging (McDonald et al., 2010).

    In each round, every task trains a model replica on its partition, and the replicas are averaged, weighted by
    token count. Early rounds are short because replicas diverge fastest at the start of training.
    """
    masses = vocabulary.masses(config.shortlist)
    class_bounds = _compute_class_bounds(
        masses, min(config.shortlist, vocabulary.lexicon.num_rows), config.classes
    )
    network = Network.untrained(
        masses, class_bounds, config.width, config.window, config.seed
    )
    hash_bucket = pmod(
        xxhash64(lit(config.seed), "doc_id"), lit(2 ** (config.rounds - 1))
    )
    for round_idx in range(config.rounds):
        round_df = encoded_df.filter(
            hash_bucket.between(2**round_idx // 2, 2**round_idx - 1)
        ).select("symbols")
        network = _run_averaging_round(
            round_df,
            network,
            config.learning_rate * (1 - round_idx / config.rounds) ** 2,
        )
    return network


def score(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    network: Network,
    config: TrainingConfig,
) -> DataFrame:
    """Score encoded documents, which need not be in the training set. See `score_documents` for the output schema."""
    log_masses = np.log10(vocabulary.masses(config.shortlist))

    def compute_context_scores(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, symbols, lengths in _iter_symbol_chunks(batches):
            log_mass_sums = np.add.reduceat(
                log_masses[symbols], np.cumsum(lengths) - lengths
            )
            context_logs = (
                network.log_likelihoods(symbols, lengths) / math.log(10) - log_mass_sums
            )
            output_batch = chunk.drop_columns("symbols").append_column(
                "n_tokens", pa.array(lengths)
            )
            yield output_batch.append_column("context_logs", pa.array(context_logs))

    input_df = encoded_df.drop("rare_words")
    schema = (
        input_df.drop("symbols")
        .schema.add("n_tokens", "long")
        .add("context_logs", "double")
    )
    count = coalesce("count", lit(0))
    rare_stats_df = (
        lookup(
            encoded_df.select("row", explode("rare_words").alias("word")),
            vocabulary.counts,
            ["word"],
        )
        .groupBy("row")
        .agg(
            F.sum(log10(count + SMOOTHING)).alias("rare_logs"),
            count_if(count == 0).alias("unknown"),
        )
    )
    scored_df = (
        input_df.mapInArrow(compute_context_scores, schema)
        .join(rare_stats_df, "row", "left")
        .fillna(0, ["rare_logs", "unknown"])
    )

    num_tokens = col("n_tokens")
    log_count_sum = (
        col("lexicon_logs")
        + col("rare_logs")
        + math.log10(vocabulary.documents + SMOOTHING)
    )
    model_score = log_count_sum + col("context_logs")
    return scored_df.select(
        "doc_id",
        "held_out",
        num_tokens,
        (num_tokens - col("unknown") - int(not vocabulary.documents)).alias("n_known"),
        lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (log_count_sum - num_tokens * math.log10(vocabulary.total_mass())).alias(
            "base_score"
        ),
        model_score.alias("score"),
        F.pow(lit(10.0), -model_score / num_tokens).alias("perplexity"),
    )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts))


def _compute_class_bounds(
    masses: np.ndarray, shortlist_size: int, num_classes: int
) -> np.ndarray:
    """Split the shortlist into classes of equal total sqrt frequency. The end token and each bucket get their own."""
    sqrt_masses = np.sqrt(masses[END_TOKEN_ID + 1 : END_TOKEN_ID + 1 + shortlist_size])
    class_ids = (
        (np.cumsum(sqrt_masses) - sqrt_masses)
        * num_classes
        // max(sqrt_masses.sum(), 1.0)
    ).astype(int)
    return np.concatenate(
        [
            [END_TOKEN_ID],
            END_TOKEN_ID + 1 + run_starts(class_ids),
            np.arange(END_TOKEN_ID + 1 + shortlist_size, len(masses) + 1),
        ]
    )


def _run_averaging_round(
    round_df: DataFrame, network: Network, learning_rate: float
) -> Network:
    def compute_weighted_delta(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        replica = replace(network, parameters=network.parameters.copy())
        optimiser = Adam(learning_rate)
        num_tokens = 0
        for _, symbols, _ in _iter_symbol_chunks(batches):
            replica.learn(symbols, optimiser)
            num_tokens += len(symbols)
        return num_tokens * np.append(replica.parameters - network.parameters, 1.0)

    *_, total_tokens = sums = sum_partition_vectors(
        round_df, compute_weighted_delta, len(network.parameters) + 1
    )
    return replace(
        network,
        parameters=(network.parameters + sums[:-1] / max(total_tokens, 1)).astype(
            np.float32
        ),
    )


def _iter_symbol_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk of encoded documents with its concatenated symbols and per-document sequence lengths."""
    for chunk in iter_chunks(batches, _SYMBOL_CHUNK_BYTES, "symbols"):
        symbols = np.frombuffer(b"".join(chunk["symbols"].to_pylist()), np.uint16)
        yield chunk, symbols, pc.binary_length(chunk["symbols"]).to_numpy().astype(
            np.int64
        ) // symbols.itemsize
