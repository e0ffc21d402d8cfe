"""Roll back deliveries that were loaded by mistake, and revalidate stored rows after a rule change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import StructType

from vigilake.functions.projection import with_columns_no_inline
from vigilake.functions.rules import Rules, validation_error, with_partition_rule
from vigilake.operators.validation import zone_name
from vigilake.plans.moves import build_change_columns, move_rows
from vigilake.schema import PROCESSED_COLUMNS
from vigilake.sources.scratch import materialize
from vigilake.sources.stored import ROW_LOCATION_COLUMNS
from vigilake.sources.zones import Zones, union_zones


def roll_back(zones: Zones, deliveries: DataFrame) -> DataFrame:
    """Delete rows matching the deliveries' `file_id`s from both zones, and return counts by file_id and zone.

    Only rows ingested as `traceable` are matched. Identical rows from other files are kept, and rolling back an
    unknown or already rolled back file is a no-op. Deleted rows are retained in the audit folder.
    """

    def find_changes() -> DataFrame:
        tables = (
            zone.widened(StructType().add("file_id", "long"))
            for zone in (zones.processed, zones.quarantine)
        )
        rows = union_zones(*(zone.read(placed=True) for zone in tables))
        row = struct(*rows.drop("zone", *ROW_LOCATION_COLUMNS).columns)
        matched = rows.join(
            materialize(deliveries.select("file_id")), "file_id", "left_semi"
        )
        return matched.select(
            build_change_columns(col("zone"), row, lit(None), when(lit(False), row))
        )

    removed = move_rows(zones, "rollback", find_changes).select(
        "original.file_id", col("old_zone").alias("zone")
    )
    return removed.groupBy("file_id", "zone").agg(count("*").alias("rows_removed"))


def reroute(zones: Zones, rules: Rules) -> DataFrame:
    """Revalidate all stored rows, move each to the correct zone, and update stale validation errors.

    Returns each changed row with its old and new zone and error. Field values and timestamps are preserved.
    """

    def find_changes() -> DataFrame:
        zone_dfs = (
            zone.with_stored_columns().read(placed=True)
            for zone in (zones.processed, zones.quarantine)
        )
        rows = union_zones(*zone_dfs)
        row = struct(*rows.drop("zone", *ROW_LOCATION_COLUMNS).columns)
        validation_cols = {
            "validation_error": validation_error(with_partition_rule(rules))
        }
        validated = with_columns_no_inline(
            rows.withColumn("old_error", col("validation_error")), validation_cols
        )
        is_unchanged = col("validation_error").eqNullSafe(col("old_error")) & (
            col("zone") == zone_name()
        )
        original = row.withField("validation_error", col("old_error"))
        return validated.filter(~is_unchanged).select(
            build_change_columns(col("zone"), original, zone_name(), row)
        )

    return move_rows(zones, "reroute", find_changes).select(
        *(f"original.{name}" for name in PROCESSED_COLUMNS),
        "old_zone",
        col("original.validation_error").alias("old_error"),
        "new_zone",
        col("record.validation_error").alias("new_error"),
    )
