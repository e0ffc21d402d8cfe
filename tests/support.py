"""Helpers for building test inputs and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigilake.operators.triggers import UPLOAD_EVENT_TYPE, Subscription
from vigilake.plans.ingest import route_records
from vigilake.schema import FIELDS
from vigilake.sources.deliveries import WATCHED_PREFIX
from vigilake.sources.tables import TABLE_SCHEMAS
from vigilake.sources.zones import Zones

CSV_HEADER = ",".join(FIELDS)
VALID_RECORD = dict(
    zip(FIELDS, ("SUB-00001", "S1", "Rash", "MILD", "2024-01-05", "2024-01-06"))
)
BASE_TIMESTAMP = datetime(2024, 6, 1, 12, tzinfo=UTC)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(**offset: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(**offset)


def make_record(**overrides) -> dict:
    """Return the default valid record with the given fields overridden or added."""
    return {
        **VALID_RECORD,
        "ingestion_timestamp": BASE_TIMESTAMP,
        "landed_at": BASE_TIMESTAMP,
        "validation_error": "reason",
        **overrides,
    }


def to_csv_text(*records: dict) -> str:
    return "".join(
        f"{line}\n"
        for line in (
            CSV_HEADER,
            *(",".join(row[name] or "" for name in FIELDS) for row in records),
        )
    )


def make_upload_notification(
    event_id: int, object_key: str, event_time: datetime
) -> dict:
    detail = {"bucket": {"name": Subscription().bucket}, "object": {"key": object_key}}
    payload = dict(zip(("source", "detail-type"), UPLOAD_EVENT_TYPE), detail=detail)
    return {
        "event_id": event_id,
        "event_time": event_time,
        "payload": json.dumps(payload),
    }


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table for a table name or DDL schema. Missing fields are null and extra fields are ignored."""
    return pa.Table.from_pylist(rows, to_arrow_schema(_resolve_schema(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), _resolve_schema(schema)
    )


def uploads(spark: SparkSession, *contents: str) -> DataFrame:
    """Build a raw_files DataFrame of uploads under the watched prefix, with file IDs starting at 0."""
    rows = [
        {
            "file_id": file_id,
            "object_key": f"{WATCHED_PREFIX}{file_id}.csv",
            "landed_at": BASE_TIMESTAMP,
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]
    return make_df(spark, "raw_files", rows)


def ingest_test_records(zones: Zones, *records: dict) -> None:
    """Ingest the records as a separate run."""
    route_records(make_df(zones.spark, "processed_history", list(records)), zones)


def write_files(output_dir: Path, contents_by_name: dict[str, str]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in contents_by_name.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


def list_data_files(directory: str) -> set[Path]:
    """List the Parquet files visible to a standard reader, skipping underscore-prefixed files and directories."""
    paths = Path(directory).rglob("*.parquet")
    return {
        path
        for path in paths
        if not any(part.startswith("_") for part in path.relative_to(directory).parts)
    }


def read_with_plain_spark(
    spark: SparkSession, directory: str, *columns: str
) -> Counter:
    """Read a directory into a multiset of rows with Spark's Parquet reader, bypassing this library."""
    return collect_multiset(spark.read.parquet(directory, mergeSchema=True), *columns)


@contextmanager
def dies_in(
    target: object, method_name: str, on_call: int = 1, after_it: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after the given call to a method, and assert that the block raises it."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) < on_call:
            return original(*args, **kwargs)
        if after_it:
            original(*args, **kwargs)
        raise OSError("the job has died")

    with patch.object(target, method_name, inject_failure), pytest.raises(
        Exception, match="the job has died"
    ):
        yield


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the SQL result, ignoring row order and float rounding. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value

    for actual_row, expected_row in zip(
        sorted(_to_tuples(actual), key=sort_key),
        sorted(_to_tuples(expected), key=sort_key),
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(approx_if_float, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return actual.num_rows


def _resolve_schema(schema: str) -> StructType:
    resolved_schema = TABLE_SCHEMAS.get(schema, schema)
    return (
        StructType.fromDDL(resolved_schema)
        if isinstance(resolved_schema, str)
        else resolved_schema
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    def normalise_value(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return tuple(value) if isinstance(value, list) else value

    return [
        tuple(map(normalise_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
