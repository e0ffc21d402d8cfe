"""Schemas and readers for the Parquet tables in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.schema import PROCESSED_SCHEMA, QUARANTINE_SCHEMA, RECORD_DDL

TABLE_SCHEMAS = {
    "raw_files": "file_id bigint, object_key string, landed_at timestamp, content string",
    "raw_adverse_events": (
        f"file_id bigint, line_no bigint, landed_at timestamp, {RECORD_DDL}, outcome string, patient_name string"
    ),
    "processed_history": PROCESSED_SCHEMA,
    "quarantine_history": QUARANTINE_SCHEMA,
    "quarantine_corrections": (
        f"correction_id bigint, {RECORD_DDL}, field_name string, new_value string, corrected_at timestamp"
    ),
    "trigger_events": "event_id bigint, event_time timestamp, payload string",
    "job_runs": "run_id bigint, object_key string, started_at timestamp, ended_at timestamp, run_state string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from a data folder."""
    return read_as(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_as(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the named table's schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def stream_table(
    spark: SparkSession, source_dir: str, table_name: str, **options
) -> DataFrame:
    """Stream Parquet files from a folder with the named table's schema, regardless of file age."""
    # By default, Spark ignores files over a week older than the newest one, which can skip files that were moved in.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        maxFileAge="36500d", **options
    )
    return reader.parquet(source_dir, recursiveFileLookup=True)
