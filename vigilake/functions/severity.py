"""Column expressions for ranking and classifying severity."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, element_at, lit, regexp_replace

from vigilake.functions.text import ascii_upper
from vigilake.schema import HIGH_SEVERITIES, SEVERITIES


def severity_rank() -> Column:
    """Return the rank from 1 (MILD) to 4 (LIFE_THREATENING), or 0 for any other string."""
    return array_position(lit(list(SEVERITIES)), col("severity")).cast("int")


def severity_name(rank: Column) -> Column:
    """Return the severity name for a rank from 1 to 4."""
    return element_at(lit(list(SEVERITIES)), rank)


def is_high_severity() -> Column:
    """Return true for a severe or life-threatening record."""
    return col("severity").isin(*HIGH_SEVERITIES)


def is_high_severity_normalised() -> Column:
    """Like `is_high_severity`, but ignoring case, whitespace and punctuation."""
    normalised = ascii_upper(regexp_replace("severity", "[^A-Za-z]", ""))
    return normalised.isin(*(name.replace("_", "") for name in HIGH_SEVERITIES))
