"""A BM25 index that retrieves all entries meeting a score threshold using block-max WAND (Ding and Suel, 2011).

Entries are grouped into blocks, and the index stores each term's global and per-block maximum weight. WAND first
scans the blocks, pruning with the global maxima and summing block maxima. It then scans the entries of the blocks
that may reach the threshold, pruning with block maxima and summing exact weights. Cursors are vectorized across a
batch of queries, so each iteration takes only a few array operations.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from vigilake.llm.batches import run_starts

K1, B = 1.2, 0.75
ENTRIES_PER_BLOCK = 8

# Weights are quantized to integers, scaled so that a query containing all of an entry's terms scores at least this.
FULL_SCORE = 1 << 16

_WEIGHT_BITS, _ID_BITS = 18, 24
_ID_SENTINEL = (1 << _ID_BITS) - 1
_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True, eq=False)
class PostingLists:
    """Weighted posting lists, sorted by key. Each key packs the list index (high bits) and the id (low bits)."""

    keys: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(
        cls, starts: np.ndarray, ids: np.ndarray, weights: np.ndarray
    ) -> "PostingLists":
        """Build posting lists from their start offsets. A trailing sentinel keeps exhausted cursors in bounds."""
        bounds = np.append(starts, len(ids))
        keys = np.repeat(np.arange(len(starts)), np.diff(bounds)) << _ID_BITS | ids
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            np.append(keys, len(starts) << _ID_BITS),
            np.append(weights, 0),
            bounds,
            maxima,
        )

    def reaching(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the ids whose total weight across a query's lists meets the threshold. `query_ids` must be sorted.

        Returns the hit key (packed query id and matched id) and the position of each contributing posting.
        Postings for the same hit are contiguous.
        """
        results = [(np.zeros(0, np.int64),) * 2]
        for start, end in pairwise(
            np.append(run_starts(query_ids // _QUERY_BATCH_SIZE), len(query_ids))
        ):
            results += self._wand(query_ids[start:end], list_ids[start:end], threshold)
        hits, positions = zip(*results)
        return np.concatenate(hits), np.concatenate(positions)

    def _wand(self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int):
        cursors = self.bounds[list_ids]
        while len(cursors):
            query_starts = run_starts(query_ids)
            ids = self.keys[cursors] & _ID_SENTINEL
            sizes = np.diff(query_starts, append=len(cursors))

            # Sort each query's cursors by id. The pivot is the first whose cumulative max weight meets the threshold.
            packed = np.sort(
                (query_ids % _QUERY_BATCH_SIZE << _ID_BITS | ids) << _WEIGHT_BITS
                | self.maxima[list_ids]
            )
            upper_bounds = np.append(0, np.cumsum(packed & (1 << _WEIGHT_BITS) - 1))
            pivot_idx = (
                np.searchsorted(upper_bounds, upper_bounds[query_starts] + threshold)
                - 1
            )
            query_pivots = (
                packed.take(pivot_idx, mode="clip") >> _WEIGHT_BITS & _ID_SENTINEL
            )
            pivot_ids = np.repeat(
                np.where(pivot_idx < query_starts + sizes, query_pivots, _ID_SENTINEL),
                sizes,
            )

            target_keys = list_ids << _ID_BITS | pivot_ids
            lagging = np.flatnonzero(ids < pivot_ids)
            cursors[lagging] = np.searchsorted(self.keys, target_keys[lagging])
            on_pivot = self.keys[cursors] == target_keys
            scores = np.add.reduceat(self.weights[cursors] * on_pivot, query_starts)
            hit_idx = np.flatnonzero(on_pivot & np.repeat(scores >= threshold, sizes))
            yield query_ids[hit_idx] << _ID_BITS | pivot_ids[hit_idx], cursors[hit_idx]

            cursors += on_pivot
            active = np.flatnonzero(cursors < self.bounds[1:][list_ids])
            query_ids = query_ids[active]
            list_ids = list_ids[active]
            cursors = cursors[active]


@dataclass(frozen=True, eq=False)
class Bm25Index:
    """A two-level inverted index: `blocks` has one posting list per term, and `entries` one per posting in `blocks`."""

    terms: pd.Index
    blocks: PostingLists
    entries: PostingLists
    order: np.ndarray

    @classmethod
    def of(cls, entries: list[np.ndarray]) -> "Bm25Index":
        """Build an index from one or more entries, each a non-empty array of word hashes."""
        if len(entries) >= _ID_SENTINEL:
            raise ValueError("Too many entries for one index")
        # Entries of similar length have similar weights, so sorting by length keeps the block maxima tight.
        lengths = np.array([len(entry) for entry in entries])
        order = np.argsort(lengths, kind="stable")
        lengths = lengths[order]
        terms, inverse = np.unique(
            np.concatenate([entries[i] for i in order]), return_inverse=True
        )
        keys, tf = np.unique(
            inverse << _ID_BITS | np.repeat(np.arange(len(order)), lengths),
            return_counts=True,
        )
        term_ids = keys >> _ID_BITS
        entry_ids = keys & _ID_SENTINEL

        doc_freq = np.bincount(term_ids)[term_ids]
        idf = np.log1p((len(order) - doc_freq + 0.5) / (doc_freq + 0.5))
        bm25 = (
            idf
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * lengths[entry_ids] / lengths.mean()))
        )
        weights = np.ceil(
            FULL_SCORE * bm25 / np.bincount(entry_ids, bm25)[entry_ids]
        ).astype(np.int64)

        block_ids = entry_ids // ENTRIES_PER_BLOCK
        block_starts = run_starts(term_ids << _ID_BITS | block_ids)
        entry_lists = PostingLists.of(block_starts, entry_ids, weights)
        block_lists = PostingLists.of(
            run_starts(term_ids[block_starts]),
            block_ids[block_starts],
            entry_lists.maxima,
        )
        return cls(pd.Index(terms), block_lists, entry_lists, order)

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each word hash, or -1 if it is out of vocabulary."""
        return self.terms.get_indexer(hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query id, entry index and normalized score of each match scoring at least `min_score`.

        Scores are normalized by the entry's BM25 score against its own terms. `query_ids` and `term_ids` are parallel
        arrays in any order, and each query is the set of terms paired with its id.
        """
        threshold = max(int(np.ceil(min_score * FULL_SCORE)), 1)
        pair_keys = np.sort(query_ids * len(self.terms) + term_ids)
        query_ids, term_ids = np.divmod(
            pair_keys[run_starts(pair_keys)], len(self.terms)
        )

        block_hits, list_ids = self.blocks.reaching(query_ids, term_ids, threshold)
        block_starts = run_starts(block_hits)
        subquery_ids = np.repeat(
            np.arange(len(block_starts)), np.diff(block_starts, append=len(list_ids))
        )
        hits, positions = self.entries.reaching(subquery_ids, list_ids, threshold)

        hit_starts = run_starts(hits)
        scores = np.add.reduceat(self.entries.weights[positions], hit_starts)
        hit_query_ids = (
            block_hits[block_starts[hits[hit_starts] >> _ID_BITS]] >> _ID_BITS
        )
        return (
            hit_query_ids,
            self.order[hits[hit_starts] & _ID_SENTINEL],
            np.minimum(scores / FULL_SCORE, 1.0),
        )
