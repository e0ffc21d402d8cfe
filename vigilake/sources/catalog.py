"""Expose the zones as Spark catalog tables for SQL users."""

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode
from pyspark.sql.types import StringType, StructField, StructType

from vigilake.sources.stored import StoredTable
from vigilake.sources.zones import Zones

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "adverse_events"
PROCESSED_TABLE = "processed_adverse_events"
QUARANTINE_TABLE = "quarantine_adverse_events"

_PARTITIONS_PER_STATEMENT = 1000


class Catalog:
    """Manages the external tables for both zones. Partitions and columns are added, never dropped."""

    def __init__(self, zones: Zones, database: str = DEFAULT_DATABASE):
        self.spark = zones.spark
        self.zones = zones
        self.database = database
        self._tables = {
            PROCESSED_TABLE: zones.processed,
            QUARANTINE_TABLE: zones.quarantine,
        }

    def read(self, table: str) -> DataFrame:
        """Read a table through the catalog, as SQL users see it."""
        return self.spark.table(self._name(table))

    def exists(self) -> bool:
        """Return whether both tables are registered."""
        return all(
            self.spark.catalog.tableExists(self._name(table)) for table in self._tables
        )

    def register(self) -> None:
        """Create the database and tables if missing. A new processed table has no registered partitions."""
        create_database(self.spark, self.database)
        for table, zone in self._tables.items():
            zone.root.create()
            if self.spark.catalog.tableExists(self._name(table)):
                self._require_own(table, zone)
            else:
                self._create(table, zone)

    def refresh(self, approved_columns: Sequence[str] = ()) -> None:
        """Register the tables and discover new partitions and files in the zones.

        Any `approved_columns` missing from either table are also added.
        """
        self.register()
        self.spark.sql(
            f"MSCK REPAIR TABLE {self._name(PROCESSED_TABLE)} ADD PARTITIONS"
        )
        self._show_new_files(approved_columns)
        for study_id in self.vanished_studies():
            log.warning(
                "The folder of study %r has vanished; its partition stays in the catalog",
                study_id,
            )

    def add_studies(
        self, study_ids: Sequence[str], approved_columns: Sequence[str] = ()
    ) -> None:
        """Refresh incrementally by registering the study partitions a run wrote, avoiding a full zone scan."""
        if not self.exists():
            self.refresh(approved_columns)
            return
        self._require_own(PROCESSED_TABLE, self.zones.processed)
        for start in range(0, len(study_ids), _PARTITIONS_PER_STATEMENT):
            batch = study_ids[start : start + _PARTITIONS_PER_STATEMENT]
            partition_specs = " ".join(
                f"PARTITION (study_id = {_quote_literal(study_id)})"
                for study_id in batch
            )
            self.spark.sql(
                f"ALTER TABLE {self._name(PROCESSED_TABLE)} ADD IF NOT EXISTS {partition_specs}"
            )
        self._show_new_files(approved_columns)

    def merge_new_columns(self) -> None:
        """Merge all file schemas and add any new columns to each table. These read as null in older files."""
        for table, zone in self._tables.items():
            self._add_columns(table, zone.with_stored_columns().schema.fields)

    def studies(self) -> DataFrame:
        """Return the `study_id` of each partition registered in the processed table."""
        encoded_id = substring_index("partition", "=", -1)
        study_id = url_decode(replace(encoded_id, lit("+"), lit("%2B")))
        return self._partitions().select(study_id.alias("study_id"))

    def vanished_studies(self) -> list[str]:
        """Return the study IDs of registered partitions whose directory no longer exists."""
        existing_dirs = set(self.zones.processed.root.names())
        return [
            _parse_study_id(name)
            for name in self._partition_names()
            if name not in existing_dirs
        ]

    def _name(self, table: str) -> str:
        return f"{_quote_identifier(self.database)}.{table}"

    def _partitions(self) -> DataFrame:
        return self.spark.sql(f"SHOW PARTITIONS {self._name(PROCESSED_TABLE)}")

    def _partition_names(self) -> list[str]:
        return [row.partition for row in self._partitions().collect()]

    def _create(self, table: str, zone: StoredTable) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(zone.partition_by)})"
            if zone.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._name(table)} ({zone.schema.toDDL()}) USING PARQUET {partition_clause} "
            f"LOCATION {_quote_literal(zone.root.qualified())}"
        )

    def _add_columns(self, table: str, fields: Sequence[StructField]) -> None:
        existing_columns = {name.lower() for name in self.read(table).columns}
        new_fields = StructType(
            [field for field in fields if field.name.lower() not in existing_columns]
        )
        if new_fields.names:
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} ADD COLUMNS ({new_fields.toDDL()})"
            )
            log.info("%s has gained the columns %s", table, ", ".join(new_fields.names))

    def _show_new_files(self, approved_columns: Sequence[str]) -> None:
        for table in self._tables:
            if approved_columns:
                self._add_columns(
                    table,
                    [StructField(name, StringType()) for name in approved_columns],
                )
            self.spark.catalog.refreshTable(self._name(table))

    def _require_own(self, table: str, zone: StoredTable) -> None:
        name = self._name(table)
        expected_location = zone.root.qualified()
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if metadata["Location"] != expected_location:
            raise ValueError(
                f"{name} is the table of {metadata['Location']}, not of {expected_location}"
            )


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. The location defaults to the session's warehouse."""
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
    )


def _parse_study_id(partition: str) -> str:
    return unquote(partition.partition("=")[2])


def _quote_literal(text: str) -> str:
    # Escape `$` because Spark substitutes `${variable}` even inside string literals.
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
