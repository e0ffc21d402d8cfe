"""Refresh the catalog and report the visible row counts before and after."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from vigilake.operators.skew import lookup
from vigilake.sources.catalog import PROCESSED_TABLE, QUARANTINE_TABLE, Catalog
from vigilake.sources.scratch import materialize


def count_visible_rows(catalog: Catalog) -> DataFrame:
    """Count the `rows` currently visible to SQL users, per registered study and for the whole quarantine table."""
    row_count = count("*").alias("rows")
    study_counts = catalog.studies().join(
        catalog.read(PROCESSED_TABLE).groupBy("study_id").agg(row_count),
        "study_id",
        "left",
    )
    processed = study_counts.fillna({"rows": 0}).select(
        lit(PROCESSED_TABLE).alias("table_name"), "study_id", "rows"
    )
    quarantine = catalog.read(QUARANTINE_TABLE).select(
        lit(QUARANTINE_TABLE).alias("table_name"), row_count
    )
    return materialize(processed.unionByName(quarantine, allowMissingColumns=True))


def refresh_and_compare(catalog: Catalog, counts_before: DataFrame) -> DataFrame:
    """Refresh both tables and compare their row counts with an earlier result of `count_visible_rows`."""
    catalog.refresh()
    keys = ["table_name", "study_id"]
    counts_after = count_visible_rows(catalog).withColumnRenamed("rows", "rows_after")
    return lookup(counts_after, counts_before, keys).select(
        *keys, coalesce("rows", lit(0)).alias("rows_before"), "rows_after"
    )
