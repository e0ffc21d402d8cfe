"""Exactly-once ingestion of file versions, notifications and missed uploads, without a caller-supplied run ID."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, when

from vigilake.plans.ingest import (
    RunCounts,
    validate_deliveries,
    record_counts,
    write_validated_records,
)
from vigilake.schema import QUARANTINE_COLUMNS
from vigilake.session import run_concurrently
from vigilake.sources.catalog import Catalog
from vigilake.sources.deliveries import Deliveries
from vigilake.sources.scratch import materialize, measured
from vigilake.sources.stored import StoredTable
from vigilake.sources.zones import Zones

_READY_MARKER = "_READY"


class Ledger:
    """A table with one entry per ingested delivery, kept consistent with the zones.

    Each run stages its validated records and file list next to the table before writing to the zones. If it is
    interrupted after staging, the next use of the ledger completes it from the staged data, even if the source
    files have since changed. If a `catalog` is given, each run also registers its study partitions there.
    """

    def __init__(
        self, zones: Zones, path: str, schema: str, catalog: Catalog | None = None
    ):
        self.zones = zones
        self.table = StoredTable(zones.spark, path, schema)
        self._catalog = catalog
        self._runs = self.table.root / "_runs"

    def settled(self) -> DataFrame:
        """Recover any interrupted runs, then return all ledger entries."""
        for run_id in self._runs.names():
            run_dir = self._runs / run_id
            if (run_dir / _READY_MARKER).exists() and self.table.appended_by(
                run_id
            ) is None:
                records, files = (
                    run_dir.spark.read.parquet((run_dir / name).literal())
                    for name in ("records", "files")
                )
                self._store(
                    run_id,
                    files,
                    records,
                    *records.agg(*record_counts(), _accepted_studies()).first()
                )
        return self.table.read()

    def ingest(self, deliveries: Deliveries, **options) -> RunCounts:
        """Ingest deliveries that are not yet listed by `settled`. `options` are passed to `validate_deliveries`.

        Each ledger entry is built from the delivery's row in `files` and its record counts.
        """
        validated = validate_deliveries(deliveries, lit(datetime.now(UTC)), **options)
        run_dir = self._runs.new_child("run")
        staging_tasks = [
            partial(materialize, deliveries.files, (run_dir / "files").path),
            partial(
                measured,
                validated,
                *record_counts(),
                _accepted_studies(),
                location=(run_dir / "records").path
            ),
        ]
        try:
            files, records_and_stats = run_concurrently(run_dir.spark, staging_tasks)
        except Exception:
            run_dir.remove()
            raise
        run_dir.mark(_READY_MARKER)
        counts = self._store(run_dir.name, files, *records_and_stats)
        run_dir.remove()
        return counts

    def _store(
        self,
        run_id: str,
        files: DataFrame,
        records: DataFrame,
        valid: int,
        invalid: int,
        studies: Sequence[str],
    ) -> RunCounts:
        entries, counts = write_validated_records(
            files, records, RunCounts(valid, invalid), self.zones, run_id
        )
        if self._catalog:
            self._catalog.add_studies(
                studies,
                records.drop("delivery", "file_id", *QUARANTINE_COLUMNS).columns,
            )
        self.table.append(entries.select(*self.table.schema.names), run_id)
        return counts


def _accepted_studies() -> Column:
    """Return an aggregate that collects the study partitions to be written, which the write's commit lists anyway."""
    return collect_set(when(col("validation_error").isNull(), col("study_id")))
