"""Mask personal data and the terms that could disclose it (Sánchez and Batet, 2016).

The protected entities are the direct identifiers in the corpus plus any words supplied by the caller. An entity's
information content is -log P(entity), where P(entity) is the fraction of all words within its context windows. A term
discloses PMI(entity; term) of that information. A term that reaches the disclosure threshold for any entity is
replaced in every document: by its generalised form if that is safe, and otherwise by a redaction placeholder.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
    log2,
    lower,
    octet_length,
    struct,
    substring,
    try_divide,
    when,
)

from vigilake.llm.batches import count_words, coverage_mask, map_chunks, concat_ranges
from vigilake.llm.corpus import ROW_KEY, ROW_KEY_DDL, select_keyed_texts, settled
from vigilake.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    extract_digits,
    find_identifiers,
)
from vigilake.llm.words import Words
from vigilake.operators.skew import lookup
from vigilake.sources.scratch import materialize, measured

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"
STEM_LENGTH = 3

# Replacement tables up to this size are broadcast to the executors. Larger ones are joined to the documents' terms.
MOST_BROADCAST_BYTES = 4 << 20

_BYTES_PER_TERM = 16
_SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected words and disclosure thresholds.

    A term must disclose less than the fraction `most_disclosure` of an entity's information content. The context
    window extends `reach` words on each side of a mention. A term is only evaluated if it co-occurs with the entity in
    at least `least_contexts` distinct contexts, since duplicates of one passage are not evidence of an association.
    """

    protected_words: tuple[str, ...] = ()
    most_disclosure: float = 0.95
    reach: int = 10
    least_contexts: int = 2


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, the detected `spans` (`kind`, `start`, `end`) and the masked `text` for each row of `docs`.

    Spans use code point offsets into the original text and are sorted by start. Their kind is an identifier kind,
    `protected`, `generalised` or `removed`. Overlapping spans are masked together, using the first span's replacement.
    Null text is treated as empty, text without spans is unchanged, duplicate rows get the same result, and empty
    input returns no rows. Texts are never truncated, null ids are preserved, and extra columns are ignored.
    See `find_disclosive_terms` for `taxonomy`.
    """
    texts = select_keyed_texts(docs)
    replacements, size_bytes = measured(
        find_disclosive_terms(docs, policy, taxonomy).select("term", "replacement"),
        F.sum(octet_length(concat_ws("", "term", "replacement")) + _BYTES_PER_TERM),
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {_SPANS_DDL}, text string"
    if (size_bytes or 0) <= MOST_BROADCAST_BYTES:
        lookup_arrays = [
            column.combine_chunks() for column in replacements.toArrow().columns
        ]
        return map_chunks(
            texts.select("doc_id", "text"),
            lambda chunk: _sanitise_chunk(chunk, policy, *lookup_arrays),
            schema,
        )

    terms = map_chunks(texts, _extract_row_terms, f"{ROW_KEY_DDL}, term string")
    replacements_by_row = lookup(terms, replacements, ["term"], "inner").groupBy(
        *ROW_KEY
    )
    joined = texts.join(
        replacements_by_row.agg(
            collect_set(struct("term", "replacement")).alias("own")
        ),
        list(ROW_KEY),
        "left",
    )
    return map_chunks(
        joined,
        lambda chunk: _sanitise_chunk(chunk, policy, *chunk["own"].flatten().flatten()),
        schema,
    )


def find_disclosive_terms(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return each disclosive `term` in lower case, with its maximum `disclosure` and its nullable `replacement`.

    A term generalises to its `broader` term in `taxonomy` (`term`, `broader`), falling back to its first three characters
    and an asterisk. The generalised form is checked against the same threshold, using the combined counts of its terms.
    """
    texts = select_keyed_texts(docs).select("text")
    term_counts = count_words(texts, lambda chunk: Words.terms(chunk).strings()).toDF(
        "term", "occurrences"
    )
    vocabulary = settled(_with_generalised_term(term_counts, taxonomy))
    total_words = vocabulary.agg(F.sum("occurrences")).first()[0] or 1

    cooccurrences = map_chunks(
        texts,
        lambda chunk: _extract_cooccurrences(chunk, policy),
        "entity bigint, context bigint, term string",
    )
    pair_aggs = (
        count("*").alias("together"),
        count_distinct("context").alias("contexts"),
    )
    pairs = settled(cooccurrences.groupBy("entity", "term").agg(*pair_aggs))
    entity_totals = pairs.groupBy("entity").agg(F.sum("together").alias("surrounding"))
    pairs = materialize(
        lookup(lookup(pairs, entity_totals, ["entity"]), vocabulary, ["term"])
    )

    information_content = log2(total_words / col("surrounding"))
    disclosure = try_divide(
        log2(col("together") / col("occurrences")) + information_content,
        information_content,
    )
    is_disclosive = coalesce(disclosure >= policy.most_disclosure, lit(False))
    disclosive_pairs = pairs.filter(
        is_disclosive & (col("contexts") >= policy.least_contexts)
    )

    form_pairs = pairs.groupBy("entity", "surrounding", "form").agg(
        F.sum("together").alias("together")
    )
    form_counts = vocabulary.groupBy("form").agg(
        F.sum("occurrences").alias("occurrences")
    )
    form_safety = lookup(form_pairs, form_counts, ["form"]).select(
        "entity", "form", (~is_disclosive).alias("harmless")
    )
    return (
        lookup(disclosive_pairs, form_safety, ["entity", "form"])
        .groupBy("term", "form")
        .agg(
            F.max(disclosure).alias("disclosure"),
            bool_and("harmless").alias("harmless"),
        )
        .select(
            "term",
            "disclosure",
            when(col("harmless"), col("form")).alias("replacement"),
        )
    )


def _with_generalised_term(
    vocabulary: DataFrame, taxonomy: DataFrame | None
) -> DataFrame:
    stem = when(
        length("term") > STEM_LENGTH,
        concat(substring("term", 1, STEM_LENGTH), lit("*")),
    )
    if taxonomy is None:
        return vocabulary.withColumn("form", stem)
    broader_terms = taxonomy.groupBy(lower("term").alias("term")).agg(
        F.min("broader").alias("form")
    )
    return lookup(vocabulary, broader_terms, ["term"]).withColumn(
        "form", coalesce("form", stem)
    )


@dataclass(frozen=True, eq=False)
class _ParsedText:
    """A text's terms and their offsets, its entity mentions, and the range of term indices each mention covers."""

    row: int
    text: str
    terms: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    mentions: list[Span]
    firsts: np.ndarray
    lasts: np.ndarray

    def outside_mentions(self) -> np.ndarray:
        return ~coverage_mask(self.firsts, self.lasts, len(self.terms))


def _parse_texts(
    texts: pa.Array,
    policy: SanitisationPolicy,
    force_include: np.ndarray | bool = False,
) -> Iterator[_ParsedText]:
    """Parse the texts that mention an entity or are selected by `force_include`."""
    protected_words = pc.utf8_lower(pa.array(policy.protected_words, pa.string()))
    should_parse = (
        np.zeros(len(texts), bool)
        | force_include
        | _contains_any_term(texts, protected_words)
    )
    identifiers = {}
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        identifiers[row] = find_identifiers(texts[row].as_py())
        should_parse[row] |= bool(identifiers[row])

    rows = np.flatnonzero(should_parse)
    words = Words.terms(texts.take(rows))
    terms, (starts, ends) = words.strings(), words.code_point_spans()
    is_protected = pc.is_in(terms, protected_words).to_numpy(zero_copy_only=False)
    for row, row_slice in zip(
        rows.tolist(), map(slice, words.bounds, words.bounds[1:])
    ):
        term_starts, term_ends = starts[row_slice], ends[row_slice]
        protected_spans = [
            Span(PROTECTED, int(term_starts[i]), int(term_ends[i]))
            for i in np.flatnonzero(is_protected[row_slice])
        ]
        mentions = identifiers.get(row, []) + protected_spans
        start_indices = np.searchsorted(
            term_ends, [mention.start for mention in mentions], side="right"
        )
        end_indices = np.searchsorted(
            term_starts, [mention.end for mention in mentions]
        )
        yield _ParsedText(
            row,
            texts[row].as_py(),
            terms[row_slice],
            term_starts,
            term_ends,
            mentions,
            start_indices,
            end_indices,
        )


def _contains_any_term(texts: pa.Array, terms: pa.Array) -> np.ndarray:
    if not len(terms):
        return np.zeros(len(texts), bool)
    words = Words.terms(texts)
    match_indices = (
        pc.indices_nonzero(pc.is_in(words.strings(), terms)).to_numpy().astype(np.int64)
    )
    return np.diff(np.searchsorted(match_indices, words.bounds)) > 0


def _extract_cooccurrences(chunk: pa.RecordBatch, policy: SanitisationPolicy) -> dict:
    """Return one row per entity-word co-occurrence. Entities are hashed so their raw values never leave the task."""
    entities, contexts, terms = [], [], []
    for parsed in _parse_texts(chunk["text"], policy):
        outside_mentions, seen = parsed.outside_mentions(), set()
        for mention, start_index, end_index in zip(
            parsed.mentions, parsed.firsts, parsed.lasts
        ):
            value = parsed.text[mention.start : mention.end].lower()
            entity = _hash(
                f"{mention.kind} {extract_digits(value) if mention.kind in ('card', 'phone') else value}"
            )
            positions = concat_ranges(
                np.array([start_index - policy.reach, end_index]),
                np.full(2, policy.reach),
            )
            positions = positions[
                (positions >= 0) & (positions < len(outside_mentions))
            ]
            positions = positions[outside_mentions[positions]]
            context_terms = parsed.terms.take(positions).to_pylist()
            new_terms = [
                term
                for position, term in zip(positions.tolist(), context_terms)
                if (entity, position) not in seen
            ]
            seen.update((entity, position) for position in positions.tolist())
            terms += new_terms
            entities += [entity] * len(new_terms)
            contexts += [_context_minhash(context_terms)] * len(new_terms)
    hashes = {
        "entity": pa.array(entities, pa.int64()),
        "context": pa.array(contexts, pa.int64()),
    }
    return {**hashes, "term": pa.array(terms, pa.string())}


def _context_minhash(words: list[str]) -> int:
    """Return the MinHash of the word bigrams. Contexts that differ by a word or two usually get the same hash."""
    return min(_hash(" ".join(bigram)) for bigram in pairwise(["", *words, ""]))


def _hash(value: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(value.encode()), signed=True)


def _extract_row_terms(chunk: pa.RecordBatch) -> dict:
    words = Words.terms(chunk["text"])
    terms = pc.dictionary_encode(words.strings())
    packed_pairs = np.unique(words.owners() << 32 | terms.indices.to_numpy())
    keys = {name: chunk[name].take(packed_pairs >> 32) for name in ROW_KEY}
    return {**keys, "term": terms.dictionary.take(packed_pairs & 0xFFFFFFFF)}


def _sanitise_chunk(
    chunk: pa.RecordBatch,
    policy: SanitisationPolicy,
    terms: pa.Array,
    replacements: pa.Array,
) -> dict:
    texts = chunk["text"]
    parsed_texts = list(_parse_texts(texts, policy, _contains_any_term(texts, terms)))
    chunk_lookup_indices = pc.index_in(
        pa.chunked_array([parsed.terms for parsed in parsed_texts], pa.string()), terms
    )
    split_offsets = np.cumsum([len(parsed.terms) for parsed in parsed_texts], dtype=int)

    spans = [[] for _ in range(len(texts))]
    masked = [None] * len(texts)
    for parsed, lookup_indices in zip(
        parsed_texts,
        np.split(chunk_lookup_indices.fill_null(-1).to_numpy(), split_offsets),
    ):
        masks = {mention: f"[{mention.kind.upper()}]" for mention in parsed.mentions}
        for i in np.flatnonzero((lookup_indices >= 0) & parsed.outside_mentions()):
            replacement = replacements[int(lookup_indices[i])].as_py()
            span = Span(
                GENERALISED if replacement else REMOVED,
                int(parsed.starts[i]),
                int(parsed.ends[i]),
            )
            masks[span] = replacement or f"[{REMOVED.upper()}]"
        spans[parsed.row] = sorted(masks, key=lambda span: span.start)
        masked[parsed.row] = _mask_spans(parsed.text, spans[parsed.row], masks)
    text = pc.coalesce(pa.array(masked, texts.type), texts)
    return {
        "doc_id": chunk["doc_id"],
        "spans": pa.array(spans, _SPANS_TYPE),
        "text": text,
    }


def _mask_spans(text: str, spans: list[Span], masks: dict[Span, str]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], masks[span]]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
