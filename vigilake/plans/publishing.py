"""Saved report definitions and the end-to-end pipeline from file ingestion to published results."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from vigilake.operators import reports
from vigilake.plans.ingest import IngestResult, ingest_folder
from vigilake.schema import PROCESSED, QUARANTINE
from vigilake.session import run_concurrently
from vigilake.sources.catalog import (
    DEFAULT_DATABASE,
    PROCESSED_TABLE,
    QUARANTINE_TABLE,
    Catalog,
)
from vigilake.sources.stored import StoredTable, generate_run_id
from vigilake.sources.zones import Zones

log = logging.getLogger(__name__)

TYPED_VIEW = "processed_typed"


@dataclass(frozen=True)
class SavedReport:
    """A report definition. `reads` lists the zones passed as arguments to `build`."""

    description: str
    build: Callable[..., DataFrame]
    reads: Sequence[str]


SAVED_REPORTS = {
    "newest_valid_records": SavedReport(
        "The 100 records accepted last", reports.newest_records, [PROCESSED]
    ),
    "events_by_study_severity": SavedReport(
        "Accepted events for each study and severity",
        reports.counts_by_study_severity,
        [PROCESSED],
    ),
    "high_severity_events": SavedReport(
        "Severe and life-threatening events with their reporting lag",
        reports.high_severity,
        [PROCESSED],
    ),
    "study_partition_check": SavedReport(
        "Size, onset range and ingestion range of each study",
        reports.partition_check,
        [PROCESSED],
    ),
    "quarantine_audit": SavedReport(
        "The 200 records quarantined last", reports.newest_quarantined, [QUARANTINE]
    ),
    "quarantine_error_summary": SavedReport(
        "Quarantined records for each error text", reports.error_summary, [QUARANTINE]
    ),
    "quality_ratio_per_run": SavedReport(
        "Valid against invalid records for each minute with a run",
        reports.quality_ratio,
        [PROCESSED, QUARANTINE],
    ),
}


class ReportBook:
    """Runs and publishes the saved reports for a pair of processed and quarantine zones."""

    def __init__(self, processed: DataFrame, quarantine: DataFrame):
        self.spark = processed.sparkSession
        self._zones = {PROCESSED: processed, QUARANTINE: quarantine}

    @classmethod
    def of_catalog(cls, catalog: Catalog) -> "ReportBook":
        """Create an instance backed by the two catalog tables, matching what SQL users see."""
        return cls(catalog.read(PROCESSED_TABLE), catalog.read(QUARANTINE_TABLE))

    @classmethod
    def of_zones(cls, zones: Zones) -> "ReportBook":
        """Create an instance from the current contents of the zone folders, without requiring a catalog."""
        return cls(zones.processed.read(), zones.quarantine.read())

    def run(self, name: str) -> DataFrame:
        """Return the result of the named report."""
        report = SAVED_REPORTS[name]
        return report.build(*(self._zones[zone] for zone in report.reads))

    def register_views(self) -> None:
        """Register each report as a temporary view with the same name."""
        for name in SAVED_REPORTS:
            self.run(name).createOrReplaceTempView(name)

    def stored(self, name: str, results_path: str) -> StoredTable:
        """Return the output table for the named report."""
        return self._table(name, results_path, self.run(name))

    def publish(
        self, results_path: str, names: Sequence[str] = tuple(SAVED_REPORTS)
    ) -> dict[str, StoredTable]:
        """Write each report's full result to a folder named after it, overwriting the previous result."""
        results = {name: self.run(name) for name in names}
        tables = {
            name: self._table(name, results_path, result)
            for name, result in results.items()
        }
        run_id = generate_run_id()
        run_concurrently(
            self.spark,
            [partial(tables[name].replace, results[name], run_id) for name in results],
        )
        for name, table in tables.items():
            log.info("The result of %s is in %s", name, table.root.path)
        return tables

    def _table(self, name: str, results_path: str, result: DataFrame) -> StoredTable:
        return StoredTable(self.spark, f"{results_path}/{name}", result.schema)


def register_typed_view(processed: DataFrame) -> DataFrame:
    """Register a temporary view of the processed zone with date-typed columns. Stored dates remain strings."""
    reports.with_typed_dates(processed).createOrReplaceTempView(TYPED_VIEW)
    return processed.sparkSession.table(TYPED_VIEW)


def count_result_rows(results: dict[str, StoredTable]) -> DataFrame:
    """Read back each published result and return its row count."""
    row_counts = (
        table.read().select(
            lit(name).alias("report_name"), count("*").alias("result_rows")
        )
        for name, table in results.items()
    )
    return reduce(DataFrame.union, row_counts)


def ingest_and_publish(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    quarantine_path: str,
    results_path: str,
    database: str = DEFAULT_DATABASE,
    **options,
) -> tuple[IngestResult, dict[str, StoredTable]]:
    """Ingest a folder, refresh the catalog and publish all reports. `options` are passed to `ingest_folder`.

    Each step runs only if the previous one succeeded. Returns the ingestion result and the
    output tables keyed by report name.
    """
    ingest_result = ingest_folder(
        spark, raw_path, processed_path, quarantine_path, **options
    )
    catalog = Catalog(ingest_result.zones, database)
    catalog.refresh(options.get("approved_columns", ()))
    return ingest_result, ReportBook.of_catalog(catalog).publish(results_path)
