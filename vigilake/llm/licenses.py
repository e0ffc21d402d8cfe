"""License notice detection using the Dice coefficient of word bigrams.

A notice is usually a small part of a document, so every sentence, line and paragraph is compared with the templates,
as well as the full text. Two lossless filters keep this cheap: a passage must contain one of a few anchor bigrams,
and it is only compared with templates that have a similar bigram count. Notices embedded in surrounding text are
found by aligning the templates with the text at each anchor.
"""

from collections.abc import Sequence
from itertools import groupby, product
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from vigilake.functions.projection import with_columns_no_inline
from vigilake.llm.corpus import coerce_text
from vigilake.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

MIN_DICE = 0.8

# Templates are embedded in the query plan as a literal, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 8 << 20

# Delimiters for paragraphs (a line without letters or digits, as in a comment block), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"[\r\n]", r"(?<=[.!?])\s|[\r\n]")
# Spelling variants mapped to their canonical form.
_CANONICAL_SPELLINGS = {"licence": "license", "https": "http"}
_FLOAT_TOLERANCE = 1e-9
_TEMPLATE_DDL = "array<struct<license: string, pairs: array<string>, bigrams: array<string>, fewest: int, most: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    least_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect license notices in `docs`, returning one row per input row without a shuffle.

    `matches` lists the passages that score at least `least_dice` against a template, best first, each with the
    `license` and `dice` score of its closest template. Additional licenses found in the remaining text are flagged
    as `embedded`; their `passage` holds the normalised words that were compared. `licenses` holds the sorted distinct
    license IDs, and `license` and `dice` come from the best match. Ties are broken by ascending license ID.

    Text that is null, empty or has no notice yields empty arrays and nulls. Text is never truncated, duplicate rows
    get identical results, extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < least_dice <= 1:
        raise ValueError("The least Dice coefficient must lie above 0 and not above 1")
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Give templates of up to {MAX_TEMPLATE_CHARACTERS} characters in all for one scan"
        )
    template_array, anchors = _prepare_templates(
        docs.sparkSession, templates, least_dice
    )

    def has_anchor(text: Column) -> Column:
        return text.rlike(_build_cue_pattern(anchors))

    def match_passage(passage: Column) -> Column:
        bigrams = array_distinct(
            _bind_once(normalise_and_tokenize(passage), _extract_bigrams)
        )
        return _bind_once(
            bigrams,
            lambda bigrams: _find_best_template(bigrams, template_array).withField(
                "passage", passage
            ),
        )

    def match_embedded(remaining_text: Column) -> Column:
        embedded_matches = _bind_once(
            normalise_and_tokenize(remaining_text),
            lambda words: _find_embedded_matches(
                words, template_array, anchors, least_dice
            ),
        )
        return when(has_anchor(remaining_text), embedded_matches).otherwise(array())

    def append_embedded_matches(passage_matches: Column) -> Column:
        remaining_text = aggregate(
            passage_matches["passage"],
            text,
            lambda acc, passage: replace(acc, passage, lit(" ")),
        )
        new_matches = F.filter(
            _bind_once(remaining_text, match_embedded),
            lambda match: ~array_contains(passage_matches["license"], match["license"]),
        )
        return concat(passage_matches, new_matches)

    text = col("text")
    passages = array_distinct(
        concat(array(text), *(split(text, pattern) for pattern in _PASSAGE_DELIMITERS))
    )
    passage_matches = _filter_by_min_dice(
        transform(F.filter(passages, has_anchor), match_passage), least_dice
    )
    ranked_matches = when(
        has_anchor(text),
        sort_array(_bind_once(passage_matches, append_embedded_matches)),
    ).otherwise(array())
    output_matches = transform(ranked_matches, lambda match: match.dropFields("rank"))

    matches = col("matches")
    return with_columns_no_inline(
        docs.select("doc_id", coerce_text()), {"matches": output_matches}
    ).select(
        "doc_id",
        get(matches, 0)["license"].alias("license"),
        get(matches, 0)["dice"].alias("dice"),
        sort_array(array_distinct(matches["license"])).alias("licenses"),
        matches,
    )


def normalise_and_tokenize(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens with canonical spellings."""
    normalised = lower(text)
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _build_cue_pattern(anchors: Sequence[str]) -> str:
    """Build a regex that matches any of the anchor bigrams in raw text.

    The alternatives are arranged as a prefix trie, so the regex engine rejects most words within a few characters.
    """

    def get_spelling_variants(word: str) -> set[str]:
        return {
            word,
            *(
                word.replace(canonical, variant)
                for variant, canonical in _CANONICAL_SPELLINGS.items()
            ),
        }

    def build_trie_regex(suffixes: list[str]) -> str:
        if "" in suffixes:
            return ""
        branches = [
            char + build_trie_regex([suffix[1:] for suffix in group])
            for char, group in groupby(suffixes, itemgetter(0))
        ]
        return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"

    anchor_variants = {
        " ".join(pair)
        for anchor in anchors
        for pair in product(*map(get_spelling_variants, anchor.split(" ")))
    }
    return f"(?<![A-Za-z])(?iu:{build_trie_regex(sorted(anchor_variants))})".replace(
        " ", r"[^\p{L}\p{N}]++"
    )


def _bind_once(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return transform(array(value), func)[0]


def _extract_bigrams(words: Column) -> Column:
    """Return the word bigrams in text order, including duplicates."""
    count = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: concat_ws(" ", a, b),
    )


def _dice_coefficient(bigrams: Column, template: Column) -> Column:
    intersection_size = size(array_intersect(bigrams, template["bigrams"]))
    return 2 * intersection_size / (size(bigrams) + size(template["bigrams"]))


def _make_match(license_id: Column, dice: Column, embedded: bool) -> Column:
    """Build a match struct whose leading `rank` field sorts the best match first."""
    return struct(
        (-dice).alias("rank"),
        license_id.alias("license"),
        dice.alias("dice"),
        lit(embedded).alias("embedded"),
    )


def _filter_by_min_dice(matches: Column, least_dice: float) -> Column:
    return F.filter(
        matches, lambda match: match["dice"] >= least_dice - _FLOAT_TOLERANCE
    )


def _find_best_template(bigrams: Column, template_array: Column) -> Column:
    """Return the `license` and `dice` of the best template that passes the length filter, or null if none does."""

    def score_template(template: Column) -> Column:
        return _bind_once(
            _dice_coefficient(bigrams, template),
            lambda dice: _make_match(template["license"], dice, embedded=False),
        )

    candidates = F.filter(
        template_array,
        lambda template: size(bigrams).between(template["fewest"], template["most"]),
    )
    return array_min(transform(candidates, score_template))


def _find_embedded_matches(
    words: Column, template_array: Column, anchors: Sequence[str], least_dice: float
) -> Column:
    """Return the best-matching span for each license whose notice appears anywhere in `words`."""

    def find_spans(bigram_sequence: Column) -> Column:
        def find_best_span_at(bigram: Column, position: Column) -> Column:
            candidates = F.filter(
                template_array,
                lambda template: array_contains(template["bigrams"], bigram),
            )
            aligned_spans = transform(
                candidates,
                lambda template: _match_aligned_template(
                    template, bigram_sequence, position
                ),
            )
            return when(
                bigram.isin(list(anchors)),
                array_min(_filter_by_min_dice(aligned_spans, least_dice)),
            )

        return array_compact(transform(bigram_sequence, find_best_span_at))

    def select_best_per_license(spans: Column) -> Column:
        def get_best_match(license_id: Column) -> Column:
            license_spans = F.filter(spans, lambda span: span["license"] == license_id)
            return array_min(transform(license_spans, span_to_match))

        return transform(array_distinct(spans["license"]), get_best_match)

    def span_to_match(span: Column) -> Column:
        passage = array_join(
            F.slice(words, span["start"] + 1, span["end"] - span["start"] + 1), " "
        )
        return _make_match(span["license"], span["dice"], embedded=True).withField(
            "passage", passage
        )

    return _bind_once(
        _bind_once(
            _bind_once(_extract_bigrams(words), find_spans), _drop_overlapping_matches
        ),
        select_best_per_license,
    )


def _match_aligned_template(
    template: Column, bigram_sequence: Column, position: Column
) -> Column:
    """Align a template with the text on the bigram at `position` and score the span it covers.

    A long text can contain a shorter license verbatim, so spans are ranked by length as well as similarity.
    """
    offset = (
        position
        - array_position(template["pairs"], bigram_sequence[position]).cast("int")
        + 1
    )
    start = greatest(offset, lit(0))
    end = offset + size(template["pairs"])

    def make_span(dice: Column) -> Column:
        rank = -dice * dice * size(template["bigrams"])
        fields = {
            "rank": rank,
            "license": template["license"],
            "dice": dice,
            "start": start,
            "end": end,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    span_bigrams = array_distinct(F.slice(bigram_sequence, start + 1, end - start))
    return _bind_once(
        _bind_once(span_bigrams, lambda bigrams: _dice_coefficient(bigrams, template)),
        make_span,
    )


def _drop_overlapping_matches(spans: Column) -> Column:
    """Keep only the best-ranked of consecutive overlapping spans, since they match the same notice."""

    def add_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        deduplicated = array_append(
            F.slice(acc, 1, size(acc) - 1), least(last_span, span)
        )
        return when(span["start"] < last_span["end"], deduplicated).otherwise(
            array_append(acc, span)
        )

    return aggregate(spans, F.slice(spans, 1, 0), add_span)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], least_dice: float
) -> tuple[Column, list[str]]:
    """Return a constant column of template bigrams and length bounds, along with the anchor bigrams.

    To reach a Dice coefficient t against a template of m bigrams, a passage needs between m * t / (2 - t) and
    m * (2 - t) / t bigrams, and must share at least the lower bound k. It therefore contains at least one of any
    m - k + 1 template bigrams (prefix filtering). The longest are chosen as anchors, since they are likely to be rare.
    """
    license_ids, texts = zip(*templates)
    templates_df = spark.sql(
        "SELECT inline(arrays_zip(:names, :texts))",
        {"names": list(license_ids), "texts": list(texts)},
    )
    min_length_ratio = least_dice / (2 - least_dice)
    num_bigrams = size("bigrams")
    prepared_df = (
        templates_df.toDF("license", "text")
        .select(
            "license",
            _bind_once(normalise_and_tokenize(col("text")), _extract_bigrams).alias(
                "pairs"
            ),
        )
        .withColumn("bigrams", array_distinct("pairs"))
        .withColumn(
            "fewest",
            greatest(
                ceil(num_bigrams * min_length_ratio - _FLOAT_TOLERANCE), lit(1)
            ).cast("int"),
        )
        .withColumn(
            "most", floor(num_bigrams / min_length_ratio + _FLOAT_TOLERANCE).cast("int")
        )
    )
    bigrams_with_length = transform(
        "bigrams", lambda bigram: struct(length(bigram), bigram.alias("bigram"))
    )
    longest_first = sort_array(bigrams_with_length, asc=False)["bigram"]
    anchors = F.slice(longest_first, 1, num_bigrams - col("fewest") + 1)
    templates_json, anchors = prepared_df.agg(
        to_json(collect_list(struct("*"))),
        array_distinct(flatten(collect_list(anchors))),
    ).first()
    return from_json(lit(templates_json), _TEMPLATE_DDL), anchors
