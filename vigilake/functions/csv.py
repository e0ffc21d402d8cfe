"""Column expressions for parsing a CSV line into values.

Spark's `from_csv` needs the column count up front and silently pads or truncates rows, but
each delivery has its own header and audits need to see every value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from vigilake.functions.text import ascii_lower
from vigilake.schema import FIELDS

# Possessive quantifiers stop the regex engine from recursing once per character on long values.
_QUOTED_TEXT_PATTERN = r'(?:[^"\\]++|\\"?+)*+'
_CELL_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN})?[^,]*)'
_QUOTED_PREFIX_PATTERN = rf'\A"({_QUOTED_TEXT_PATTERN})"?'


def is_blank_line(line: Column) -> Column:
    """Return true if the line is empty or only spaces, and so is neither a header nor a record."""
    return trim(line) == ""


def split_cells(line: Column) -> Column:
    """Split a line into comma-separated cells, preserving their quotes."""
    quote_aware_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN))
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def cell_value(cell: Column) -> Column:
    """Return the unquoted, untrimmed value of a cell, or null if it is empty."""
    unquoted = replace(
        regexp_replace(cell, _QUOTED_PREFIX_PATTERN, "$1"), lit('\\"'), lit('"')
    )
    return nullif(when(cell.startswith('"'), unquoted).otherwise(cell), lit(""))


def parse_header(line: Column) -> Column:
    """Parse a header line into ASCII-lowercased column names."""
    return transform(split_cells(ascii_lower(line)), cell_value)


def contains_field_name(line: Column) -> Column:
    """Return true if the line contains any of the six field names, ignoring case."""
    return line.rlike("(?i)" + "|".join(FIELDS))
