"""Detect and mask PII in free-text event descriptions, where dropping columns cannot enforce the privacy policy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    lower,
    min_by,
    position,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substr,
    when,
)

from vigilake.operators.skew import lookup
from vigilake.sources.scratch import materialize

# (count column, regex, mask) for each PII type, in the order applied. The email pattern is anchored
# to the start of a word or the end of the previous match, which keeps the search linear in the
# length of the text.
CONTACT_PATTERNS = (
    (
        "emails",
        r"(?:\G|(?<![A-Za-z0-9._-]))[A-Za-z0-9._-]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)++",
        "[EMAIL]",
    ),
    ("phones", r"[+][0-9][0-9 -]{6,}[0-9]", "[PHONE]"),
    ("birth_dates", r"[Dd][Oo][Bb]:? ?[0-9]{4}-[0-9]{2}-[0-9]{2}", "[DOB]"),
)

# Honorifics that mark the next word as a person's name.
TITLES = ("dr", "mr", "mrs", "ms", "miss", "mx", "prof")

# Cue words that often precede a person's name.
NAME_CUE_WORDS = (
    "patient",
    "pt",
    "subject",
    "name",
    "named",
    "says",
    "said",
    "per",
    "by",
    "nurse",
    "doctor",
    "spouse",
    "wife",
    "husband",
    "mother",
    "father",
    "son",
    "daughter",
    "caregiver",
)

# Nouns that mark the preceding name as a medical eponym, as in "Stevens Johnson syndrome".
EPONYM_NOUNS = (
    "syndrome",
    "disease",
    "palsy",
    "sign",
    "phenomenon",
    "reaction",
    "lymphoma",
    "sarcoma",
)

# A word or bigram is a clinical term if at least this fraction of the texts containing it do not format it
# like a name.
_MIN_PLAIN_SHARE = 0.25

_CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
_ALL_CAPS = r"(?:\p{Lu}['’])?\p{Lu}{2,}+(?:-\p{Lu}++)?+(?!\p{L})"
_ANY_WORD = r"\p{L}++(?:['’-]\p{L}++)*+"
_TITLE = rf"(?i:{'|'.join(TITLES)})(?:\. ?| )"
# Without a full stop, the other titles can also be ordinary words or abbreviations, as in "MS relapse".
_UNAMBIGUOUS_TITLE = rf"(?i:(?:{'|'.join(TITLES)})\. ?|(?:dr|mrs|prof) )"
_NAME_CUE = rf"(?i:(?:{'|'.join(NAME_CUE_WORDS)})(?: of)?)[.:]? "
_EPONYM_NOUN = rf"(?i:{'|'.join(EPONYM_NOUNS)})"
_CAPITALISED_SEQUENCE = rf"(?!{_NAME_CUE}|{_TITLE}){_CAPITALISED}(?: (?:\p{{Lu}}\. )?(?!{_TITLE}){_CAPITALISED})*+"
_SURNAME_FIRST = rf"{_CAPITALISED}, (?!{_NAME_CUE}|{_TITLE}){_CAPITALISED}(?! \p{{Lu}})"

# (cue pattern, candidate name pattern) pairs for each evidence type, strongest evidence first.
_CUES = {
    "title": (
        (_TITLE, _CAPITALISED_SEQUENCE),
        (_UNAMBIGUOUS_TITLE, rf"{_ALL_CAPS}(?: {_ALL_CAPS})?+|{_ANY_WORD}"),
    ),
    "introduction": (
        (_NAME_CUE, f"{_SURNAME_FIRST}|{_CAPITALISED_SEQUENCE}"),
        # All-caps words suggest a name only if the cue is not also in all caps.
        (rf"(?!\p{{Lu}}{{2}}){_NAME_CUE}", rf"{_ALL_CAPS}(?:,? {_ALL_CAPS})++"),
    ),
    "capitals": (("", f"{_SURNAME_FIRST}|{_CAPITALISED_SEQUENCE}"),),
}
_CUED_NAME = "|".join(
    f"{cue}(?:{name})" for pairs in _CUES.values() for cue, name in pairs
)
_MENTION = rf"(?<![\p{{L}}\p{{N}}])(?:{_CUED_NAME})(?:(?:['’]s)? {_EPONYM_NOUN}\b)?"


def mask_contacts(records: DataFrame) -> DataFrame:
    """Return records whose text has contact details or a birth date, adding `masked_event` and a count per PII type."""
    # Prefiltering is safe: if no pattern matches the original text, nothing is replaced, so none can match later.
    combined_pattern = "|".join(pattern for _, pattern, _ in CONTACT_PATTERNS)
    masked = records.filter(col("adverse_event").rlike(combined_pattern)).withColumn(
        "masked_event", col("adverse_event")
    )
    for pii_type, pattern, mask in CONTACT_PATTERNS:
        masked = masked.withColumns(
            {
                pii_type: regexp_count("masked_event", lit(pattern)),
                "masked_event": regexp_replace("masked_event", pattern, mask),
            }
        )
    return masked


def find_person_names(processed: DataFrame) -> DataFrame:
    """Return records whose event text names a person, with the `names` and the strongest `evidence` for them.

    Text after a title is a name regardless of case. After a cue word such as "says", a name must
    contain a word or bigram that is outside the clinical vocabulary (out-of-vocabulary, OOV).
    Without a cue, two capitalised OOV words are required. The vocabulary is learnt from how each word
    and bigram is written in the input texts, so title-case clinical terms are not mistaken for names.
    """
    texts = materialize(processed.select("adverse_event").distinct())
    mention = col("mention")
    evidence = col("evidence")
    name_span = regexp_replace(mention, rf"\A(?:{_TITLE}|{_NAME_CUE})", "")
    mentions = materialize(
        texts.select(
            "adverse_event",
            explode(_extract_distinct_matches("adverse_event", _MENTION)).alias(
                "mention"
            ),
        )
        .filter(mention.rlike("[ .]") & ~mention.rlike(rf" {_EPONYM_NOUN}\z"))
        .select(
            "adverse_event",
            when(mention.rlike(rf"\A{_TITLE}"), "title")
            .when(mention.rlike(rf"\A{_NAME_CUE}"), "introduction")
            .otherwise("capitals")
            .alias("evidence"),
            name_span.alias("run"),
        )
        .withColumn(
            "written",
            explode(
                concat(
                    _extract_distinct_matches("run", rf"(?!\p{{Lu}}\.){_ANY_WORD}"),
                    _extract_bigrams("run"),
                )
            ),
        )
    )

    is_bigram = col("written").contains(" ")
    is_oov = col("clinical").isNull()
    is_cued_name = (evidence == "introduction") & (
        col("foreign_words") + col("foreign_pairs") > 0
    )
    is_name = (evidence == "title") | is_cued_name | (col("foreign_words") >= 2)
    # Without a cue, the span may begin with a capitalised clinical term, so start at the first OOV word.
    name_start = when(evidence == "capitals", col("first_foreign")).otherwise(1)
    detected_names = (
        lookup(
            mentions.withColumn("word", lower("written")),
            _build_clinical_vocabulary(texts, mentions),
            ["word"],
        )
        .groupBy("adverse_event", "evidence", "run")
        .agg(
            count_if(is_oov & ~is_bigram).alias("foreign_words"),
            count_if(is_oov & is_bigram).alias("foreign_pairs"),
            F.min(when(is_oov & ~is_bigram, position("written", "run"))).alias(
                "first_foreign"
            ),
        )
        .filter(is_name)
        .groupBy("adverse_event")
        .agg(
            sort_array(collect_set(substr("run", name_start))).alias("names"),
            min_by(evidence, array_position(lit(list(_CUES)), evidence)).alias(
                "evidence"
            ),
        )
    )
    return processed.join(materialize(detected_names), "adverse_event").select(
        *processed.columns, "names", "evidence"
    )


def _build_clinical_vocabulary(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the words and bigrams that appear often enough in lower case, or as an entire text, to be clinical."""
    _, email_pattern, _ = CONTACT_PATTERNS[0]
    text = regexp_replace("adverse_event", email_pattern, " ")
    lowercase_words = _extract_distinct_matches(text, r"(?<!\p{L})\p{Ll}++(?!\p{L})")
    plain_bigrams = F.filter(
        _extract_bigrams(text), lambda bigram: bigram.rlike(r" \p{Ll}")
    )
    standalone_word = regexp_extract_all(
        "adverse_event", lit(r"\A\P{L}*+(\p{L}++)\P{L}*+\z")
    )
    return (
        texts.select(
            explode(concat(lowercase_words, plain_bigrams, standalone_word)).alias(
                "written"
            ),
            lit(1).alias("plain"),
        )
        .union(mentions.select("written", lit(0)))
        .groupBy(lower("written").alias("word"))
        .agg((avg("plain") >= _MIN_PLAIN_SHARE).alias("clinical"))
        .filter("clinical")
    )


def _extract_bigrams(text: Column | str) -> Column:
    """Extract the distinct pairs of adjacent words separated by a single space."""
    return array_distinct(
        regexp_extract_all(text, lit(r"(?<!\p{L})(?=(\p{L}++ \p{L}++))"), 1)
    )


def _extract_distinct_matches(text: Column | str, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(pattern), 0))
