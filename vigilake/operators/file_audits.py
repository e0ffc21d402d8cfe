"""Audit what permissive parsing discards from delivered files, so that no data is dropped silently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    get,
    posexplode,
    when,
)

from vigilake.functions.csv import (
    cell_value,
    split_cells,
    is_blank_line,
    contains_field_name,
)
from vigilake.schema import FIELDS
from vigilake.sources.deliveries import BAD_HEADER, USABLE, Deliveries


def check_headers(deliveries: Deliveries) -> DataFrame:
    """Return each file's status (ignored, empty, usable or bad header) and any missing or repeated columns."""
    return deliveries.files.select(
        "file_id", "status", "missing_columns", "repeated_columns"
    )


def summarize_header_layouts(deliveries: Deliveries) -> DataFrame:
    """Summarize the distinct headers of files that have records, and when each was first and last seen.

    A first line with none of the field names may be a record or free text, so its `layout` is null.
    """
    header_text = array_join("header", ",", "")
    return (
        deliveries.files.filter(col("status").isin(USABLE, BAD_HEADER))
        .groupBy(
            when(contains_field_name(header_text), header_text).alias("layout"),
            "status",
        )
        .agg(
            count("*").alias("file_count"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
    )


def audit_line_losses(deliveries: Deliveries) -> DataFrame:
    """Count skipped lines, padded or truncated records, and dropped values for each usable file."""
    # Skipped lines have null `cells`, so they count as neither short nor long.
    lines = deliveries.lines.select(
        "file_id",
        array_size("header").alias("width"),
        when(~is_blank_line(col("line")), split_cells(col("line"))).alias("cells"),
    )
    width_diff = array_size("cells") - col("width")
    dropped_cells = F.filter(
        F.slice("cells", col("width") + 1, width_diff),
        lambda cell: cell_value(cell).isNotNull(),
    )
    return lines.groupBy("file_id").agg(
        count("cells").alias("records"),
        count_if(col("cells").isNull()).alias("skipped_lines"),
        count_if(width_diff < 0).alias("short_records"),
        count_if(width_diff > 0).alias("long_records"),
        F.sum(when(width_diff > 0, array_size(dropped_cells)).otherwise(0)).alias(
            "dropped_values"
        ),
    )


def audit_withheld_columns(deliveries: Deliveries) -> DataFrame:
    """List delivered columns beyond the six fields with their non-null counts, without exposing any values."""
    column_name = col("column_name")
    extra_cells = (
        deliveries.lines.filter(
            (array_size("header") > len(FIELDS)) & ~is_blank_line(col("line"))
        )
        .withColumn("cells", split_cells(col("line")))
        .select(
            "file_id",
            "landed_at",
            "cells",
            posexplode("header").alias("index", "column_name"),
        )
        .filter(column_name.isNotNull() & ~column_name.isin(*FIELDS))
    )
    return extra_cells.groupBy("column_name").agg(
        count_distinct("file_id").alias("file_count"),
        count(cell_value(get("cells", "index"))).alias("filled_values"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )
