"""Declarative validation rules.

A rule pairs a Spark predicate with an error message, so a whole rule set compiles to one generated
projection. To add a rule, pass `(*standard_rules(), my_rule)` wherever `rules` is accepted.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    nullif,
    octet_length,
    regexp_count,
    when,
)

from vigilake.functions.dates import is_valid_iso_date, parse_iso_date, to_utc_date
from vigilake.functions.text import is_blank, is_non_empty
from vigilake.schema import FIELDS, SEVERITIES

# Format of a pseudonymised subject ID.
SUBJECT_ID_PATTERN = r"\ASUB-[0-9]{5}\z"

# Error messages stored with quarantined records. Reports group by them, so the wording must not change.
MISSING_FIELD_MESSAGE = "Missing required field: %s"
INVALID_FORMAT_MESSAGE = "Invalid %s format: '%s'"
INVALID_VALUE_MESSAGE = "Invalid %s value: '%s'"
REPORT_BEFORE_ONSET_MESSAGE = "report_date '%s' is before onset_date '%s'"
REPORT_IN_FUTURE_MESSAGE = "report_date '%s' is in the future"
INVALID_PARTITION_MESSAGE = "study_id cannot name a folder: '%s'"
MESSAGE_SEPARATOR = ", "

# Directory names are limited to 255 bytes. Each escaped character in a partition value takes three.
_MAX_STUDY_ID_BYTES = 255 - len("study_id=")
_PARTITION_ESCAPE_PATTERN = r"""[\x00-\x1F\x7F"#%'*/:=?\[\\\]^{]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation check on one field. A record fails when `violated` is true; null counts as a pass."""

    name: str
    field: str
    violated: Column
    message: Column

    @property
    def fails(self) -> Column:
        """The `violated` predicate, with null treated as false."""
        return self.violated.eqNullSafe(True)


Rules = Sequence[Rule]


def required(field: str) -> Rule:
    """Build a rule that rejects null, empty and whitespace-only values."""
    return Rule(
        "required", field, is_blank(col(field)), lit(MISSING_FIELD_MESSAGE % field)
    )


def well_formed(
    name: str,
    field: str,
    predicate: Column,
    message_template: str = INVALID_FORMAT_MESSAGE,
) -> Rule:
    """Build a rule that requires the field to satisfy `predicate`. Null and empty values are left to `required`."""
    value = col(field)
    return Rule(
        name,
        field,
        is_non_empty(value) & ~predicate,
        format_string(message_template, lit(field), value),
    )


@cache
def format_rules(severities: tuple[str, ...] = SEVERITIES) -> Rules:
    """Return the rules that validate the format of individual fields."""
    return (
        well_formed(
            "subject_id_format",
            "subject_id",
            col("subject_id").rlike(SUBJECT_ID_PATTERN),
        ),
        well_formed(
            "severity_value",
            "severity",
            col("severity").isin(*severities),
            INVALID_VALUE_MESSAGE,
        ),
        well_formed("date_format", "onset_date", is_valid_iso_date(col("onset_date"))),
        well_formed(
            "date_format", "report_date", is_valid_iso_date(col("report_date"))
        ),
    )


def report_not_before_onset() -> Rule:
    """Build a rule that rejects a report date earlier than the onset date."""
    onset_date = col("onset_date")
    report_date = col("report_date")
    # Compare the strings first to short-circuit date parsing for nearly all records.
    is_before_onset = (
        (report_date < onset_date)
        & is_valid_iso_date(onset_date)
        & is_valid_iso_date(report_date)
    )
    return Rule(
        "date_order",
        "report_date",
        is_before_onset,
        format_string(REPORT_BEFORE_ONSET_MESSAGE, report_date, onset_date),
    )


def report_not_in_future() -> Rule:
    """Build an optional rule that rejects a report date later than the UTC ingestion date."""
    report_date = col("report_date")
    is_future = parse_iso_date(report_date) > to_utc_date("ingestion_timestamp")
    return Rule(
        "future_report",
        "report_date",
        is_future,
        format_string(REPORT_IN_FUTURE_MESSAGE, report_date),
    )


@cache
def standard_rules(severities: tuple[str, ...] = SEVERITIES) -> Rules:
    """Return the eleven rules that every record must pass, in error message order."""
    return (
        *map(required, FIELDS),
        *format_rules(severities),
        report_not_before_onset(),
    )


def with_partition_rule(rules: Rules | None = None) -> Rules:
    """Append a rule for jobs that write records: `study_id` must be a valid partition value.

    This quarantines records that would otherwise fail the entire write or lose their `study_id`.
    """
    return (*(rules or standard_rules()), _study_partition_rule())


@cache
def _study_partition_rule() -> Rule:
    study_id = col("study_id")
    num_bytes = octet_length("study_id")
    escaped_bytes = num_bytes + 2 * regexp_count(
        study_id, lit(_PARTITION_ESCAPE_PATTERN)
    )
    is_too_long = (
        (num_bytes > _MAX_STUDY_ID_BYTES // 3)
        & (escaped_bytes > _MAX_STUDY_ID_BYTES)
        & ~is_blank(study_id)
    )
    is_invalid = (
        is_too_long | study_id.contains("\0") | (study_id == _HIVE_DEFAULT_PARTITION)
    )
    return Rule(
        "folder_name",
        "study_id",
        is_invalid,
        format_string(INVALID_PARTITION_MESSAGE, study_id),
    )


def is_valid(rules: Rules | None = None) -> Column:
    """Return true if a record passes every rule; never null. Does not build error messages."""
    return ~reduce(operator.or_, (rule.fails for rule in rules or standard_rules()))


def validation_error(rules: Rules | None = None) -> Column:
    """Return the concatenated messages of all failed rules, or null for a valid record."""
    return _join_error_messages(tuple(rules or standard_rules()))


@lru_cache
def _join_error_messages(rules: tuple[Rule, ...]) -> Column:
    messages = (when(rule.violated, rule.message) for rule in rules)
    return nullif(concat_ws(MESSAGE_SEPARATOR, *messages), lit(""))
