"""Move stored rows between zones, update them in place, or delete them.

The change set is persisted before either zone is modified. An interrupted move is resumed from its change set
before the next one starts. Change sets are retained in the audit folder as an audit trail.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vigilake.schema import PROCESSED
from vigilake.sources.scratch import measured
from vigilake.sources.stored import ROW_LOCATION_COLUMNS
from vigilake.sources.zones import Zones

log = logging.getLogger(__name__)


def build_change_columns(
    old_zone: Column, original: Column, new_zone: Column, record: Column
) -> list[Column | str]:
    """Build the change set columns for rows that were read with their row location columns.

    The `original` row is deleted from `old_zone`, and `record` is appended to `new_zone` unless `new_zone` is null.
    """
    columns = {
        "old_zone": old_zone,
        "original": original,
        "new_zone": new_zone.cast("string"),
        "record": record,
    }
    return [
        *ROW_LOCATION_COLUMNS,
        *(column.alias(name) for name, column in columns.items()),
    ]


def move_rows(
    zones: Zones, kind: str, find_changes: Callable[[], DataFrame]
) -> DataFrame:
    """Compute, persist and apply a change set, and return it along with any resumed changes of the same kind.

    Only data files that contain a changed row are rewritten. The caller should refresh the catalog afterwards.
    """
    resumed = [
        changes
        for name, changes in apply_pending_moves(zones).items()
        if name.startswith(f"{kind}-")
    ]
    folder = (zones.audit / "moves").new_child(kind)
    changes, count = measured(find_changes(), F.count("*"), location=folder.path)
    if count:
        (zones.audit / "pending_moves").mark(folder.name)
        apply_pending_moves(zones)
    else:
        changes = changes.limit(0)
        folder.remove()
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), resumed, changes
    )


def apply_pending_moves(zones: Zones) -> dict[str, DataFrame]:
    """Apply all pending or partially applied change sets and return them keyed by name."""
    pending_dir = zones.audit / "pending_moves"
    applied = {}
    for name in pending_dir.names():
        folder = zones.audit / f"moves/{name}"
        changes = applied[name] = zones.spark.read.parquet(folder.literal())
        routes = changes.groupBy("old_zone", "new_zone").count().collect()

        # Append before deleting, so a failure in between causes temporary duplicates rather than data loss.
        for zone_name in {route.new_zone for route in routes} & zones.by_name.keys():
            inserts = changes.filter(col("new_zone") == zone_name).select("record.*")
            inserts = (
                inserts.drop("validation_error") if zone_name == PROCESSED else inserts
            )
            zones.by_name[zone_name].append(inserts, name)
        for zone_name in {route.old_zone for route in routes}:
            zones.by_name[zone_name].remove(
                changes.filter(col("old_zone") == zone_name), name
            )

        pending_dir.move_files([name], zones.audit / "finished_moves")
        for old_zone, new_zone, count in routes:
            log.info(
                "%d rows went from %s to %s, as listed in %s",
                count,
                old_zone,
                new_zone or "no zone",
                folder.path,
            )
    return applied
