"""Substring deduplication using difference-cover sampling.

A difference cover is a set of remainders modulo a period such that every remainder is the difference of two of
them. For any offset between two copies of a passage, there is a position within one period at which both fall on
the cover (Burkhardt and Kärkkäinen, 2003). It is therefore enough to hash short anchors at the cover
positions and expand only the duplicated anchors to the full windows around them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sha2, struct, unhex

from vigilake.llm.batches import coverage_mask, flatten_list_column, map_chunks
from vigilake.llm.corpus import (
    ROW_KEY,
    ROW_KEY_DDL,
    select_keyed_texts,
    settled,
    drop_rejected,
)
from vigilake.llm.words import Words, hash_windows
from vigilake.operators.skew import lookup
from vigilake.sources.scratch import materialize

_POSITION_KEY = (*ROW_KEY, "start")

# Naive DuckDB reference implementation of the query over `documents`. The tests compare the two.
KEPT_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER following AS passage
    FROM words
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER following = 20
), repeats AS (
    SELECT doc_id, place, true AS is_repeat FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), judged AS (
    SELECT doc_id, place, word,
        count(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


@dataclass(frozen=True)
class DifferenceCover:
    """A difference cover. Defaults to the perfect cover of period 13, which samples 4 of every 13 positions."""

    period: int = 13
    remainders: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.remainders for b in self.remainders
        }
        if len(differences) < self.period or not set(self.remainders) <= differences:
            raise ValueError(
                f"{self.remainders} is not a difference cover modulo {self.period}"
            )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Duplicates are detected on the original input, before
    any removal, by comparing 128-bit hashes. Null ids sort last, and different texts with the same id are ordered
    by checksum. Rows with the same id and text count as one document and get the same result.

    Returns one row per row of `docs`: `doc_id`, `n_words`, `n_removed` and `text`, the remaining words joined by
    single spaces. Null and empty texts yield an empty text, and an empty input yields no rows. Long texts are never
    truncated, and extra columns are ignored.

    Later exact duplicates of a whole text have all their windows removed and skip the search. Anchors and windows
    are matched with aggregations that combine map-side. Even a passage shared by a third of all documents therefore
    shuffles only one row per task, and occurrences are never compared pairwise.
    """
    if window < cover.period:
        raise ValueError("The window must be at least as long as the cover's period")
    search = _SubstringSearch(window, cover)
    texts = select_keyed_texts(docs)
    duplicates = _find_exact_duplicates(texts)

    anchors = map_chunks(
        drop_rejected(texts, duplicates),
        search.anchors,
        f"anchor bigint, {ROW_KEY_DDL}, start int",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("count"), *(F.max(c).alias(c) for c in _POSITION_KEY)
    )
    unique_anchors = _starts_by_row(
        anchor_counts.filter(col("count") == 1), "lone_anchors"
    )
    texts = _with_starts(
        texts, settled(unique_anchors.unionByName(duplicates, allowMissingColumns=True))
    )

    windows = map_chunks(
        texts, search.windows, f"high bigint, low bigint, {ROW_KEY_DDL}, start int"
    )
    first_windows = (
        windows.groupBy("high", "low")
        .agg(F.min(struct(*_POSITION_KEY)).alias("first"))
        .select("first.*")
    )
    texts = _with_starts(texts, _starts_by_row(first_windows, "first_windows"))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_chunks(
        texts,
        search.kept_words,
        f"doc_id {id_type}, n_words bigint, n_removed bigint, text string",
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the keys of documents whose full text also appears under a smaller id, flagged with `is_copy`."""
    digests = materialize(
        texts.select(*ROW_KEY, unhex(sha2("text", 256)).alias("digest"))
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    candidates = lookup(
        digests, id_ranges.filter(col("first") < col("last")), ["digest"], "inner"
    )
    duplicates = candidates.filter(col("doc") > col("first"))
    return settled(duplicates.select(*ROW_KEY, lit(True).alias("is_copy")).distinct())


def _starts_by_row(positions: DataFrame, output_col: str) -> DataFrame:
    """Collect start positions into one list per document. Each list is bounded by the document's length."""
    return (
        positions.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(collect_list("start").alias(output_col))
    )


def _with_starts(texts: DataFrame, starts: DataFrame) -> DataFrame:
    return texts.join(starts.hint("merge"), list(ROW_KEY), "left")


@dataclass(frozen=True)
class _SubstringSearch:
    """The three search passes over a batch of texts. Positions are word indices within the whole batch."""

    window: int
    cover: DifferenceCover

    def anchors(self, batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"])
        starts = np.flatnonzero(self._is_anchor(words))
        return {
            "anchor": hash_windows(words.hashes(), starts, self._anchor_length()),
            **_to_document_positions(batch, words, starts),
        }

    def windows(self, batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"])
        search_mask = np.repeat(
            batch["is_copy"].is_null().to_numpy(zero_copy_only=False), words.counts()
        )
        starts = np.flatnonzero(self._may_repeat(batch, words) & search_mask)
        hashes = words.hashes()
        high, low = (
            hash_windows(hashes, starts, self.window, family) for family in (0, 1)
        )
        return {
            "high": high,
            "low": low,
            **_to_document_positions(batch, words, starts),
        }

    def kept_words(self, batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"])
        is_duplicate = self._may_repeat(batch, words)
        is_duplicate[_to_batch_positions(batch["first_windows"], words)] = False
        starts = np.flatnonzero(is_duplicate)
        is_removed = coverage_mask(starts, starts + self.window, len(words))
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts(),
            "n_removed": np.diff(
                np.searchsorted(np.flatnonzero(is_removed), words.bounds)
            ),
            "text": words.joined(~is_removed),
        }

    def _anchor_length(self) -> int:
        """Return the longest anchor length that fits in a window from any start in the window's first period."""
        return self.window - self.cover.period + 1

    def _is_anchor(self, words: Words) -> np.ndarray:
        doc_positions = np.arange(len(words)) - np.repeat(
            words.bounds[:-1], words.counts()
        )
        in_cover = np.isin(
            np.arange(words.counts().max()) % self.cover.period, self.cover.remainders
        )
        return in_cover[doc_positions] & _window_fits(words, self._anchor_length())

    def _may_repeat(self, batch: pa.RecordBatch, words: Words) -> np.ndarray:
        """Flag the starts of windows that contain a duplicated anchor, including all windows of an exact duplicate."""
        is_shared_anchor = self._is_anchor(words)
        is_shared_anchor[_to_batch_positions(batch["lone_anchors"], words)] = False
        anchors = np.flatnonzero(is_shared_anchor)
        is_candidate = coverage_mask(
            np.maximum(anchors - self.cover.period + 1, 0), anchors + 1, len(words)
        )
        return is_candidate & _window_fits(words, self.window)


def _window_fits(words: Words, length: int) -> np.ndarray:
    return np.arange(len(words)) <= np.repeat(words.bounds[1:] - length, words.counts())


def _to_document_positions(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict:
    row_indices = words.owners()[starts]
    keys = {name: batch[name].to_numpy()[row_indices] for name in ROW_KEY}
    return {**keys, "start": (starts - words.bounds[row_indices]).astype(np.int32)}


def _to_batch_positions(starts: pa.Array, words: Words) -> np.ndarray:
    row_indices, doc_positions = flatten_list_column(starts)
    return words.bounds[row_indices] + doc_positions
