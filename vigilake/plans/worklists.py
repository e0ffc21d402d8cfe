"""Export per-study CSV worklists of the quarantined records that data managers still need to correct."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, concat_ws, regexp_replace, sha2, substring, when

from vigilake.functions.text import is_blank
from vigilake.operators.corrections import find_uncorrected_records
from vigilake.sources.stored import StoredTable, generate_run_id

# Partition for records with a blank study_id.
NO_STUDY_PARTITION = "no-study"

# RFC 4180 with whitespace trimming disabled, because corrections are matched to records on exact values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvTable(StoredTable):
    """A table stored as UTF-8 CSV files, with nulls written as empty fields and empty strings as a pair of quotes."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(**_CSV_OPTIONS)

    def _reader(self) -> DataFrameReader:
        # Spark replaces empty fields with nullValue and then reads that as null, so it must not match any real value.
        return self.spark.read.format("csv").options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )


def export_worklists(
    quarantine: DataFrame, corrections: DataFrame, path: str
) -> DataFrame:
    """Write uncorrected records to one `list=<study>` partition per study, overwriting the previous worklists.

    Returns the rows read back from the output. Large worklists are split into several files, each with a header.
    """
    records = find_uncorrected_records(quarantine, corrections).withColumn(
        "list", _worklist_name()
    )
    table = CsvTable(records.sparkSession, path, records.schema, partition_by=["list"])
    table.replace(
        table.balanced(records).sortWithinPartitions("list", "validation_error"),
        generate_run_id(),
    )
    return table.read().drop("list")


def _worklist_name() -> Column:
    """Build a filesystem-safe worklist name. The checksum distinguishes IDs that differ only in case or punctuation."""
    study_id = col("study_id")
    sanitized_id = substring(regexp_replace(study_id, "[^A-Za-z0-9-]", "_"), 1, 40)
    checksum = substring(sha2(study_id, 256), 1, 16)
    return when(is_blank(study_id), NO_STUDY_PARTITION).otherwise(
        concat_ws("-", sanitized_id, checksum)
    )
