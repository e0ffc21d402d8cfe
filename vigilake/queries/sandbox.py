"""Isolated sandbox zones for running jobs without affecting production data."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigilake.session import run_concurrently
from vigilake.sources.catalog import Catalog, create_database
from vigilake.sources.scratch import create_scratch_folder
from vigilake.sources.stored import generate_run_id
from vigilake.sources.tables import read_table
from vigilake.sources.zones import Zones


def create_empty_zones(spark: SparkSession) -> Zones:
    """Create empty processed and quarantine zones in a scratch folder."""
    folder = create_scratch_folder(spark, "zones")
    return Zones(spark, f"{folder}/processed", f"{folder}/quarantine")


def copy_into(
    zones: Zones, processed_df: DataFrame, quarantine_df: DataFrame | None = None
) -> Zones:
    """Append rows to the zones as is, without revalidating them."""
    writes = ((zones.processed, processed_df), (zones.quarantine, quarantine_df))
    run_concurrently(
        zones.spark,
        [
            partial(zone.append, df, generate_run_id())
            for zone, df in writes
            if df is not None
        ],
    )
    return zones


def create_zones_with_processed_history(spark: SparkSession, data_dir: str) -> Zones:
    """Create sandbox zones seeded with the processed history, leaving the quarantine empty."""
    return copy_into(
        create_empty_zones(spark), read_table(spark, data_dir, "processed_history")
    )


def create_zones_with_history(spark: SparkSession, data_dir: str) -> Zones:
    """Create sandbox zones seeded with the processed and quarantine history."""
    return copy_into(create_empty_zones(spark), *read_history(spark, data_dir))


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the processed and quarantined records from previous runs."""
    return read_table(spark, data_dir, "processed_history"), read_table(
        spark, data_dir, "quarantine_history"
    )


def create_sandbox_database(spark: SparkSession) -> str:
    """Create a database with a unique name prefixed with `sandbox_`, and return the name."""
    name = f"sandbox_{uuid.uuid4().hex}"
    create_database(spark, name, create_scratch_folder(spark, "database"))
    return name


def create_sandbox_catalog(zones: Zones) -> Catalog:
    """Create a catalog for the zones in an isolated database, to avoid table name collisions."""
    return Catalog(zones, create_sandbox_database(zones.spark))
