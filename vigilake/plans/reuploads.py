"""Zones for senders who correct a file by re-uploading it under the same object key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when
from pyspark.sql.types import StructType

from vigilake.functions.rules import Rules
from vigilake.operators.skew import lookup
from vigilake.operators.triggers import upload_version
from vigilake.operators.validation import with_landing_timestamp, validity_counts
from vigilake.plans.ingest import route_records
from vigilake.plans.revisions import roll_back
from vigilake.schema import FIELDS, PROCESSED
from vigilake.sources.deliveries import USABLE, Deliveries
from vigilake.sources.scratch import materialize, scratch_scope
from vigilake.sources.stored import StoredTable
from vigilake.sources.zones import Zones, union_zones

_STATE_COLUMNS = ("uploads", "last_file_id", "records_added", "records_removed")
_INDEX_SCHEMA = (
    "object_key string, file_id bigint, landed_at timestamp, run_id string, replaced_file_id bigint, "
    + ", ".join(f"{name} bigint" for name in _STATE_COLUMNS)
)


class ReplaceableZones:
    """Processed and quarantine zones that retain only the records of the latest usable upload per object key.

    Each record is stored with its upload's file_id, so replacing an upload rewrites only the data files containing
    its records. An index table has one row per usable upload, recording the key's state after that upload's run.
    """

    def __init__(self, spark: SparkSession, processed_path: str, quarantine_path: str):
        self.zones = Zones(spark, processed_path, quarantine_path)
        lineage = StructType().add("file_id", "long")
        self.processed, self.quarantine = self.zones.processed.widened(
            lineage
        ), self.zones.quarantine.widened(lineage)
        self.index = StoredTable(
            spark, (self.zones.audit / "uploads").path, _INDEX_SCHEMA
        )

    def ingest(
        self, deliveries: Deliveries, run_id: str, rules: Rules | None = None
    ) -> None:
        """Ingest usable uploads, replacing older uploads of the same key regardless of arrival order.

        The index is updated before the zones, so an interrupted run can be resumed by
        rerunning it with the same `run_id`.
        """
        with scratch_scope():
            incoming = materialize(
                with_landing_timestamp(deliveries.records()).drop("landed_at")
            )
            if self.index.appended_by(run_id) is None:
                self._update_index(
                    deliveries.files.filter(col("status") == USABLE), incoming, run_id
                )
            entries = self.index.read_appended(run_id)
            current = entries.filter(col("file_id") == col("last_file_id"))
            route_records(
                incoming.join(current, "file_id", "left_semi"),
                self.zones,
                run_id,
                rules,
                traceable=True,
            )

        replaced = current.select(col("replaced_file_id").alias("file_id")).dropna()
        if not replaced.isEmpty():
            roll_back(self.zones, replaced)

    def report(self) -> DataFrame:
        """Return each key's current upload, its record counts per zone, and its diff against the previous upload."""
        counts_by_file = (
            self._stored()
            .groupBy("file_id")
            .agg(*validity_counts(col("zone") == PROCESSED))
        )
        states = (
            _get_latest_states(self.index.read())
            .select("object_key", "state.*")
            .withColumnRenamed("last_file_id", "file_id")
        )
        return states.join(counts_by_file, "file_id").select(
            "object_key",
            "file_id",
            "uploads",
            "valid_records",
            "invalid_records",
            "records_added",
            "records_removed",
        )

    def _stored(self) -> DataFrame:
        return union_zones(self.processed.read(), self.quarantine.read())

    def _update_index(self, files: DataFrame, incoming: DataFrame, run_id: str) -> None:
        index = self.index.read().filter(col("run_id") != run_id)
        upload_cols = ["object_key", "file_id", "landed_at"]
        new = materialize(files.select(upload_cols).join(index, "file_id", "left_anti"))
        existing = index.join(new, "object_key", "left_semi")
        states = materialize(
            _summarize_upload_history(existing.select(upload_cols), new).join(
                _get_latest_states(existing), "object_key", "left"
            )
        )

        # If only one of the last two uploads is new, the other is the current upload, so its records are in the zones.
        records = incoming.join(new, "file_id", "left_semi").unionByName(
            self._stored(), allowMissingColumns=True
        )
        diff_cols = {
            name: coalesce(name, f"state.{name}")
            for name in ("records_added", "records_removed")
        }
        states = states.join(
            _diff_uploads(states.filter("needs_comparing"), records),
            "object_key",
            "left",
        ).withColumns(
            {
                **diff_cols,
                "replaced_file_id": col("state.last_file_id"),
                "run_id": lit(run_id),
            }
        )
        self.index.append(
            lookup(new, states, ["object_key"]).select(*self.index.schema.names), run_id
        )


def _get_latest_states(index: DataFrame) -> DataFrame:
    """Return the latest `state` for each key, which is the one with the highest upload count."""
    return index.groupBy("object_key").agg(
        F.max(struct(*_STATE_COLUMNS)).alias("state")
    )


def _summarize_upload_history(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Return each key's upload count, its two latest uploads, and whether either of them is new."""
    uploads = existing.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    upload = col("upload")
    versions = uploads.select(
        "object_key",
        upload_version().withField("is_new", col("is_new")).alias("upload"),
    )
    latest = versions.groupBy("object_key").agg(F.max(upload).alias("last"))
    return (
        lookup(versions, latest, ["object_key"])
        .groupBy("object_key", "last")
        .agg(
            count("*").alias("uploads"),
            F.max(when(upload < col("last"), upload)).alias("previous"),
        )
        .select(
            "object_key",
            "uploads",
            col("last.file_id").alias("last_file_id"),
            col("previous.file_id").alias("previous_file_id"),
            greatest("last.is_new", "previous.is_new").alias("needs_comparing"),
        )
    )


def _diff_uploads(upload_pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records added and removed between each key's previous and latest upload, including duplicates."""
    has_previous = col("previous_file_id").isNotNull().alias("has_previous")
    signed_uploads = upload_pairs.select(
        "object_key", has_previous, "last_file_id", lit(1)
    ).union(
        upload_pairs.select("object_key", has_previous, "previous_file_id", lit(-1))
    )
    return (
        records.join(
            signed_uploads.toDF("object_key", "has_previous", "file_id", "sign"),
            "file_id",
        )
        # With no previous upload every record counts as added, so there is no need to group by field values.
        .groupBy(
            "object_key", *(when(col("has_previous"), col(name)) for name in FIELDS)
        )
        .agg(F.sum("sign").alias("change"))
        .groupBy("object_key")
        .agg(
            F.sum(greatest("change", lit(0))).alias("records_added"),
            F.sum(greatest(-col("change"), lit(0))).alias("records_removed"),
        )
    )
