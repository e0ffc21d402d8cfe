"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index on byte position and value.

Fingerprints within Hamming distance d match in at least 8 - d byte positions. Fingerprints are bucketed by their
bytes, candidate pairs in each bucket are filtered by their number of matching bytes, and the remaining pairs are
verified by exact Hamming distance. For large corpora the bucket key combines several byte positions, which keeps
buckets small without losing recall.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from vigilake.llm.batches import flatten_list_column, map_chunks, concat_ranges
from vigilake.llm.corpus import ROW_KEY, select_keyed_texts, drop_rejected
from vigilake.llm.words import Words
from vigilake.operators.components import connected_components
from vigilake.operators.skew import lookup
from vigilake.sources.scratch import compact_partitions, measured

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

# Larger buckets, caused by near-duplicates of one text, are split into slices. Each slice pair is compared separately.
MAX_BUCKET_SIZE = 4096

_FINGERPRINT_BYTES = 8
_TARGET_BUCKET_SIZE = 32
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (bigint) and `component_id` for each row of `docs`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and `component_id` is the
    smallest id in the connected component. A text shorter than `shingle_size` words is a single shingle. Null and empty
    texts have fingerprint zero and are grouped together. A bit set in exactly half of the shingles is 0. Duplicate
    rows get the same result, `component_id` is null only if every id in the group is null, and empty input returns no
    rows. All shingles contribute regardless of text length, and extra columns are ignored.
    """
    fingerprinted, n_rows = _with_fingerprints(docs, shingle_size)
    return _with_components(fingerprinted, n_rows, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Repeated rows are deduplicated."""
    fingerprinted, n_rows = _with_fingerprints(docs, shingle_size)
    is_duplicate = ~col("doc_id").eqNullSafe(col("component_id"))
    deduplicated = drop_rejected(
        docs,
        compact_partitions(
            _with_components(fingerprinted, n_rows, max_distance).filter(is_duplicate),
            n_rows,
        ),
    )
    has_duplicate_ids = fingerprinted.select("doc_id").distinct().count() < n_rows
    return (
        deduplicated.dropDuplicates(["doc_id", "text"])
        if has_duplicate_ids
        else deduplicated
    )


def compute_fingerprints(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bitwise majority of the XXH64 hashes of its ASCII-lowercased word shingles."""
    words = Words.split(pc.ascii_lower(texts))
    word_counts = words.counts()
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    start_indices = concat_ranges(words.bounds[:-1], shingle_counts)
    data, offsets = words.spaced()
    end_offsets = (
        offsets[
            start_indices
            + np.repeat(np.minimum(word_counts, shingle_size), shingle_counts)
        ]
        - 1
    )
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, memoryview(offsets[start_indices]), memoryview(end_offsets)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(start_indices),
    )

    # Deriving bit counts from a histogram of byte values takes an eighth of the steps of counting bits directly.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    fingerprint_bytes = np.empty((len(texts), _FINGERPRINT_BYTES), np.uint8)
    for position, byte_values in enumerate(
        hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ):
        bit_counts = (
            np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
        )
        fingerprint_bytes[:, position] = np.packbits(
            2 * bit_counts > shingle_counts[:, None]
        )
    return fingerprint_bytes.view(np.int64).ravel()


def link_fingerprints(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance`.

    `fingerprints` must be distinct. Tasks reduce their matches to a spanning forest, so dense groups produce few edges.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "Shared bytes are guaranteed only for distances from 0 to 7 bits"
        )
    key_bytes = next(
        (
            k
            for k in range(1, _FINGERPRINT_BYTES - max_distance)
            if n_fingerprints <= _TARGET_BUCKET_SIZE * 256**k
        ),
        _FINGERPRINT_BYTES - max_distance,
    )
    # Near-duplicates differ in at most `max_distance` bytes, so `key_bytes` of the first `key_bytes + max_distance` match.
    masks = [
        sum(0xFF << 8 * i for i in positions)
        for positions in combinations(range(key_bytes + max_distance), key_bytes)
    ]
    postings = fingerprints.select(
        "fingerprint",
        explode(lit(np.array(masks, np.uint64).view(np.int64))).alias("positions"),
    ).withColumn("bytes", col("fingerprint").bitwiseAND(col("positions")))

    bucket_key = ["positions", "bytes"]
    n_slices = col("slices")
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    slice_counts = postings.groupBy(*bucket_key).agg(
        ceil(count("*") / max_bucket_size).alias("slices")
    )
    skewed_buckets, n_skewed = measured(slice_counts.filter(n_slices > 1), count("*"))
    if n_skewed:
        paired = lookup(postings, skewed_buckets, bucket_key).fillna(1, ["slices"])
        paired = paired.withColumn("other", explode(sequence(lit(0), n_slices - 1)))
        postings = paired.filter(
            (col("other") != slice_id) | (n_slices == 1)
        ).withColumn(
            "tile", least("other", slice_id) * n_slices + greatest("other", slice_id)
        )
        bucket_key = [*bucket_key, "tile"]

    grouped = (
        postings.select(*bucket_key, "fingerprint")
        .repartition(*bucket_key)
        .groupBy(*bucket_key)
    )
    buckets = grouped.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return buckets.select("members").mapInArrow(
        lambda batches: _build_spanning_forests(batches, max_distance),
        "a bigint, b bigint",
    )


def _with_fingerprints(docs: DataFrame, shingle_size: int) -> tuple[DataFrame, int]:
    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        keys = {name: chunk[name] for name in ("doc_id", *ROW_KEY)}
        return {
            **keys,
            "fingerprint": compute_fingerprints(chunk["text"], shingle_size),
        }

    texts = select_keyed_texts(docs)
    fingerprinted = map_chunks(
        texts,
        fingerprint_chunk,
        f"{texts.drop('text').schema.toDDL()}, fingerprint bigint",
    )
    return measured(fingerprinted, count("*"))


def _with_components(
    fingerprinted: DataFrame, n_rows: int, max_distance: int
) -> DataFrame:
    # Deduplicate by fingerprint so that exact duplicates are searched only once.
    min_ids = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_fingerprints, n_rows = measured(
        compact_partitions(min_ids, n_rows), count("*")
    )
    edges = compact_partitions(
        link_fingerprints(distinct_fingerprints, n_rows, max_distance).distinct(),
        n_rows,
    )
    clusters = connected_components(edges).withColumnRenamed("node", "fingerprint")

    canonical_ids = (
        distinct_fingerprints.join(clusters, "fingerprint")
        .groupBy("cluster")
        .agg(F.min("first_id").alias("leader"))
    )
    components = distinct_fingerprints.join(
        lookup(clusters, canonical_ids, ["cluster"]), "fingerprint", "left"
    )
    components = components.select(
        "fingerprint", coalesce("leader", "first_id").alias("component_id")
    )
    return lookup(fingerprinted, components, ["fingerprint"])


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest per batch by comparing bucket members at offsets 1, 2, ..., vectorised across buckets."""
    for batch in batches:
        bucket_ids, members = flatten_list_column(batch["members"])
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        bucket_ids = np.append(bucket_ids, -1)
        left, offset = np.arange(len(members)), 1
        while len(left := left[bucket_ids[left + offset] == bucket_ids[left]]):
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matching_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(
                matching_bytes >= _FINGERPRINT_BYTES - max_distance
            )
            verified = left[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            roots = _union_roots(
                roots, node_indices[verified], node_indices[verified + offset]
            )
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
