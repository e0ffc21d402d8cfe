"""Verify that the zones contain exactly the delivered records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from vigilake.functions.rules import Rules
from vigilake.operators.reconciliation import compare_counts_by_key
from vigilake.operators.validation import zone_name
from vigilake.plans.ingest import (
    validate_deliveries,
    log_rejected_files,
    filter_rejected_files,
)
from vigilake.schema import FIELDS
from vigilake.sources.deliveries import Deliveries
from vigilake.sources.zones import Zones


@dataclass(frozen=True, eq=False)
class ZoneAudit:
    """Audit result: records whose stored and delivered counts differ, and files that could not be compared."""

    differences: DataFrame
    uncompared_files: DataFrame


def audit_zones(
    deliveries: Deliveries, zones: Zones, rules: Rules | None = None
) -> ZoneAudit:
    """Reconcile delivered records with stored records, including duplicate counts. Neither zone is modified.

    Each difference contains the zone, the six fields, delivered_copies, stored_copies, the `finding` (lost or surplus)
    and the first_file_id that delivered the record. The comparison is null-safe.
    """
    keys = ["zone", *FIELDS]
    # Lead with the hash so that the aggregation sorts on a number instead of strings with a common prefix.
    key_cols = [xxhash64(*keys).alias("_order"), *keys]
    expected = validate_deliveries(deliveries, col("landed_at"), rules).withColumn(
        "zone", zone_name()
    )
    counts = compare_counts_by_key(
        ["_order", *keys],
        F.min("upload")["delivery"].alias("first_file_id"),
        delivered_copies=expected.select(
            *key_cols, struct("ingestion_timestamp", "delivery").alias("upload")
        ),
        stored_copies=zones.read().select(*key_cols),
    )
    delivered = col("delivered_copies")
    stored = col("stored_copies")
    finding = when(stored < delivered, "lost").otherwise("surplus").alias("finding")
    differences = counts.filter(stored != delivered).select(
        *keys, delivered, stored, finding, "first_file_id"
    )
    log_rejected_files(deliveries.files)
    return ZoneAudit(differences, filter_rejected_files(deliveries.files))
