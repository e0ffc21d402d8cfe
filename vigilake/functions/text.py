"""String predicates and conversions that are stricter than Spark's `trim`, `lower` and `upper`."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim

_NON_WHITESPACE_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text, including Unicode whitespace."""
    # Fast path: nearly every value starts with a visible ASCII character, and a range check is cheaper than a regex.
    return text.isNull() | ~(
        text.between("!", "~") | text.rlike(_NON_WHITESPACE_PATTERN)
    )


def is_non_empty(text: Column) -> Column:
    """Return true if the text has at least one character, even a space; never null."""
    return text.isNotNull() & (text != "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def normalise_term(term: Column) -> Column:
    """Trim spaces from an event term and lowercase its ASCII letters."""
    return ascii_lower(trim(term))


def shape(text: Column) -> Column:
    """Return the format mask of a value, e.g. `aaa-9999` for `sub-0042`."""
    return translate(
        text, digits + ascii_uppercase + ascii_lowercase, "9" * 10 + "A" * 26 + "a" * 26
    )
