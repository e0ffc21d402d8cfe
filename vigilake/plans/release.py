"""Release corrected or repaired records from quarantine into the processed zone."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from vigilake.functions.rules import Rules, is_valid, with_partition_rule
from vigilake.operators.corrections import apply_corrections
from vigilake.operators.quarantine import repair_formats
from vigilake.plans.moves import build_change_columns, move_rows
from vigilake.schema import PROCESSED, QUARANTINE
from vigilake.sources.stored import ROW_LOCATION_COLUMNS
from vigilake.sources.zones import Zones


def release_corrected(
    zones: Zones, corrections: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Release quarantined rows that are valid after correction, and return them with their `original` values."""
    rules = with_partition_rule(rules)
    return _release(
        zones,
        lambda quarantine: apply_corrections(quarantine, corrections, rules).filter(
            is_valid(rules)
        ),
    )


def release_repaired(zones: Zones, rules: Rules | None = None) -> DataFrame:
    """Release quarantined rows that are valid after normalizing whitespace, case and date formats."""
    return _release(
        zones, lambda quarantine: repair_formats(quarantine, with_partition_rule(rules))
    )


def _release(zones: Zones, fix_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Release the rows returned by `fix_rows` with a new ingestion timestamp, preserving any extra columns."""

    def find_changes() -> DataFrame:
        quarantine = zones.quarantine.with_stored_columns()
        fixed = fix_rows(quarantine.read(placed=True)).withColumn(
            "ingestion_timestamp", lit(datetime.now(UTC))
        )
        original = col("original").dropFields(*ROW_LOCATION_COLUMNS)
        record = struct(*quarantine.schema.names).dropFields("validation_error")
        return fixed.select(
            build_change_columns(lit(QUARANTINE), original, lit(PROCESSED), record)
        )

    return move_rows(zones, "release", find_changes).select("record.*", "original")
