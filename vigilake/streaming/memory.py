"""Per-record state for streaming jobs, partitioned to avoid a full scan in each micro-batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, lit, pmod, regexp_substr

from vigilake.sources.stored import StoredTable

_NUM_UNDATED_PARTITIONS = 16


class RecordStateStore:
    """Store per-record state rows, partitioned by the record's onset month.

    Onset dates in a micro-batch usually span a few months, so it reads only a few partitions however long the job has
    run. Records with an unparseable onset month are hashed by study ID into separate partitions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.table = StoredTable(
            spark, path, f"{schema}, shelf string", partition_by=["shelf"]
        )

    def add(self, df: DataFrame, run_id: str) -> None:
        """Append rows to the state table. Idempotent per `run_id`."""
        self.table.append(df.withColumn("shelf", _build_partition_key()), run_id)

    def near(self, records: DataFrame) -> DataFrame:
        """Return all state rows in the partitions these records map to, including rows for other records."""
        return self.table.read_partitions_of(
            records.withColumn("shelf", _build_partition_key())
        ).drop("shelf")


def _build_partition_key() -> Column:
    month = regexp_substr("onset_date", lit(r"\A20[0-9]{2}-(?:0[1-9]|1[0-2])"))
    return coalesce(
        month,
        format_string(
            "undated-%d", pmod(F.hash("study_id"), lit(_NUM_UNDATED_PARTITIONS))
        ),
    )
