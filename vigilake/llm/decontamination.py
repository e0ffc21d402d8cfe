"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, and each document passage queries the index within the task that reads the
document. Retrieved candidates are then verified by measuring the passage's verbatim overlap with the item's question
and answer. Matching ignores case and punctuation, and the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from vigilake.llm.batches import concat_ranges, run_starts, make_text_udf
from vigilake.llm.bm25 import Bm25Index
from vigilake.llm.corpus import ROW_KEY, select_keyed_texts, coerce_text, drop_rejected
from vigilake.llm.words import Words, hash_windows
from vigilake.sources.scratch import materialize

# Passages overlap by the length of an entry, so a copied entry is always fully contained in one passage. Longer
# items are split into multiple entries.
PASSAGE_WORDS = 256
ENTRY_WORDS = 64

# The index is sent to every executor. Larger benchmarks are sharded into multiple indexes, with one pass per shard.
MOST_INDEX_BYTES = 16 << 20

_BYTES_PER_ITEM = 64
_LEAKS_DDL = "array<struct<item_id: string, bm25_share: double, question_overlap: double, answer_overlap: double>>"
_LEAK_METRICS = ("bm25_share", "question_overlap", "answer_overlap")
_LEAKS_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.string()), *((name, pa.float64()) for name in _LEAK_METRICS)]
    )
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a benchmark item as leaked.

    A passage retrieves an item if it scores at least `least_bm25_share` of the item's score against its own words.
    A word overlaps if it is part of an n-gram of `run_words` words that also occurs in the passages. The item is
    leaked if the overlap reaches `least_question` for the question, or `least_overlap` for the question and answer
    combined. Items shorter than `least_words` words are skipped, as they are indistinguishable from ordinary text.
    """

    least_bm25_share: float = 0.5
    run_words: int = 4
    least_question: float = 0.8
    least_overlap: float = 0.5
    least_words: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_leaks` and `leaks` (sorted by item) for each row of `docs`.

    `benchmark` must have `item_id` and either `question` and `answer`, or a single `text` whose last third is treated
    as the answer. Each leak has a string `item_id`, `bm25_share`, `question_overlap` and `answer_overlap`; the overlap
    is null for a part with no words. Null texts are treated as empty in both inputs, duplicate items are reported
    once, and duplicate documents each get the same result. An empty benchmark flags nothing, and empty `docs` yields
    no rows. Texts are never truncated, overlap thresholds are inclusive, null ids are preserved, and extra columns
    are ignored.
    """
    items, num_shards = _prepare_benchmark_items(benchmark)
    if num_shards == 1:
        doc_leaks = docs.select(
            "doc_id", _build_leaks_column(items, rules).alias("leaks")
        )
    else:
        grouped = _find_leaks_multipass(docs, items, num_shards, rules).groupBy(
            *ROW_KEY
        )
        merged = grouped.agg(sort_array(collect_set("leak")).alias("leaks"))
        doc_leaks = select_keyed_texts(docs).join(merged, list(ROW_KEY), "left")
        doc_leaks = doc_leaks.withColumn("leaks", coalesce("leaks", array()))
    num_leaks = size("leaks").cast("bigint")
    return doc_leaks.select(
        "doc_id",
        (num_leaks > 0).alias("contaminated"),
        num_leaks.alias("n_leaks"),
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop the rows of `docs` that `find_leaks` flags as contaminated, preserving all columns."""
    items, num_shards = _prepare_benchmark_items(benchmark)
    if num_shards == 1:
        return docs.filter(size(_build_leaks_column(items, rules)) == 0)
    return drop_rejected(docs, _find_leaks_multipass(docs, items, num_shards, rules))


def _prepare_benchmark_items(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated items and the number of index shards. `answer` is null when `question` includes it."""
    if {"question", "answer"} <= set(benchmark.columns):
        question = coerce_text("question")
        answer = coerce_text("answer")
    else:
        question = coerce_text()
        answer = lit(None).cast("string")
    items = benchmark.select(
        col("item_id").cast("string"),
        question.alias("question"),
        answer.alias("answer"),
    )
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws("", *items.columns)) + _BYTES_PER_ITEM)
    ).first()[0]
    return items.distinct(), -(-(total_bytes or 1) // MOST_INDEX_BYTES)


def _build_leaks_column(items: DataFrame, rules: LeakThresholds) -> Column:
    table = items.toArrow().sort_by([(name, "ascending") for name in items.columns])
    return make_text_udf(_Screen.of(table, rules).leaks, _LEAKS_DDL)(coerce_text())


def _find_leaks_multipass(
    docs: DataFrame, items: DataFrame, num_shards: int, rules: LeakThresholds
) -> DataFrame:
    def search_shard(shard_id: int) -> DataFrame:
        shard = items.filter(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard_id
        )
        return materialize(
            select_keyed_texts(docs).select(
                *ROW_KEY, explode(_build_leaks_column(shard, rules)).alias("leak")
            )
        )

    return reduce(DataFrame.union, map(search_shard, range(num_shards)))


@dataclass(frozen=True, eq=False)
class _Screen:
    """Leak detector holding the index, the entry-to-item mapping, and each item's word hashes and question length."""

    rules: LeakThresholds
    index: Bm25Index | None
    item_of_entry: np.ndarray
    ids: list[str | None]
    items: list[tuple[np.ndarray, int]]

    @classmethod
    def of(cls, table: pa.Table, rules: LeakThresholds) -> "_Screen":
        questions, answers = (
            _hash_words(table[name].fill_null("")) for name in ("question", "answer")
        )
        items, entries = [], []
        for question, answer, is_combined in zip(
            questions, answers, table["answer"].is_null().to_pylist()
        ):
            words = np.concatenate([question, answer])
            # Index the question separately when long enough, so it can be retrieved without its answer.
            index_separately = min(len(question), len(answer)) >= rules.least_words
            if len(words) >= max(rules.least_words, 1):
                for part in (question, answer) if index_separately else (words,):
                    entries += [
                        (len(items), entry)
                        for entry in np.array_split(part, -(-len(part) // ENTRY_WORDS))
                    ]
            items.append((words, len(question) - is_combined * (len(question) // 3)))
        index = Bm25Index.of([entry for _, entry in entries]) if entries else None
        return cls(
            rules,
            index,
            np.array([idx for idx, _ in entries], int),
            table["item_id"].to_pylist(),
            items,
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        doc_leaks = [[] for _ in range(len(texts))]
        for doc_idx, item_idx, score, context in (
            self._candidates(Words.terms(texts)) if self.index else ()
        ):
            words, question_len = self.items[item_idx]
            mask = _overlap_mask(words, context, min(self.rules.run_words, len(words)))
            q_overlap, a_overlap = (
                part.mean() if len(part) else None
                for part in np.split(mask, [question_len])
            )
            question_leaked = (
                question_len >= max(self.rules.least_words, 1)
                and q_overlap >= self.rules.least_question
            )
            if question_leaked or mask.mean() >= self.rules.least_overlap:
                doc_leaks[doc_idx].append(
                    (self.ids[item_idx], score, q_overlap, a_overlap)
                )
        return pa.array(doc_leaks, _LEAKS_TYPE)

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield (document index, item index, best score, word hashes in and around the matching passages)."""
        hashes = words.hashes()
        stride = PASSAGE_WORDS - ENTRY_WORDS
        passage_counts = np.maximum(-(-(words.counts() - ENTRY_WORDS) // stride), 1)
        doc_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
        starts = words.bounds[doc_indices] + stride * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        ends = np.minimum(starts + PASSAGE_WORDS, words.bounds[doc_indices + 1])

        term_ids = self.index.term_numbers(hashes)
        in_vocab = np.flatnonzero(term_ids >= 0)
        left = np.searchsorted(in_vocab, starts)
        right = np.searchsorted(in_vocab, ends)
        query_ids = np.repeat(np.arange(len(starts)), right - left)
        hits, entry_ids, scores = self.index.search(
            query_ids,
            term_ids[in_vocab[concat_ranges(left, right - left)]],
            self.rules.least_bm25_share,
        )

        pair_keys = doc_indices[hits] * len(self.items) + self.item_of_entry[entry_ids]
        order = np.argsort(pair_keys)
        for start, end in pairwise(np.append(run_starts(pair_keys[order]), len(order))):
            doc_idx, item_idx = divmod(int(pair_keys[order[start]]), len(self.items))
            margin = len(self.items[item_idx][0])
            passage_ids = np.unique(hits[order[start:end]])
            lower = np.maximum(starts[passage_ids] - margin, words.bounds[doc_idx])
            upper = np.minimum(ends[passage_ids] + margin, words.bounds[doc_idx + 1])
            lower[1:] = np.maximum(lower[1:], upper[:-1])
            yield doc_idx, item_idx, scores[order[start:end]].max(), hashes[
                concat_ranges(lower, upper - lower)
            ]


def _hash_words(texts: pa.ChunkedArray) -> list[np.ndarray]:
    words = Words.terms(texts.combine_chunks())
    return np.split(words.hashes(), words.bounds[1:-1])


def _overlap_mask(item: np.ndarray, passage: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the item's words that are covered by an n-gram also present in the passage."""
    item_ngrams, passage_ngrams = (
        hash_windows(part, np.arange(len(part) - n + 1), n) for part in (item, passage)
    )
    return np.convolve(np.isin(item_ngrams, passage_ngrams), np.ones(n, int)) > 0
