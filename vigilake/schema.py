"""Schemas for adverse event records and the processed and quarantine zones."""

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# Required fields, in schema order. All are strings.
FIELDS = (
    "subject_id",
    "study_id",
    "adverse_event",
    "severity",
    "onset_date",
    "report_date",
)

# Allowed severities, in ascending order.
SEVERITIES = ("MILD", "MODERATE", "SEVERE", "LIFE_THREATENING")
HIGH_SEVERITIES = ("SEVERE", "LIFE_THREATENING")

# subject_id is a pseudonym that is unique only within its study.
SUBJECT_KEY = ("study_id", "subject_id")

# Reports that share this key are versions of the same case.
CASE_KEY = ("subject_id", "study_id", "adverse_event", "onset_date")

PROCESSED = "processed"
QUARANTINE = "quarantine"

RECORD_DDL = ", ".join(f"{name} string" for name in FIELDS)

_RECORD_FIELDS = [StructField(name, StringType()) for name in FIELDS]
_INGESTION_TIMESTAMP_FIELD = StructField("ingestion_timestamp", TimestampType())

PROCESSED_SCHEMA = StructType([*_RECORD_FIELDS, _INGESTION_TIMESTAMP_FIELD])
QUARANTINE_SCHEMA = StructType(
    [
        *_RECORD_FIELDS,
        StructField("validation_error", StringType()),
        _INGESTION_TIMESTAMP_FIELD,
    ]
)

PROCESSED_COLUMNS = tuple(PROCESSED_SCHEMA.names)
QUARANTINE_COLUMNS = tuple(QUARANTINE_SCHEMA.names)
