"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vigilake.session import tuned
from vigilake.sources.folders import NO_CRC_OPTIONS, Folder, OwnFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_NARROW_ROWS_PER_FILE = 50_000

_scoped_folders: ContextVar[list[OwnFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vigilake-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named subfolder of the shared folder that is deleted when the application exits."""
    folder = get_shared_folder(spark).new_child(prefix)
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the folders that `create_scratch_folder` created in the block. Intended for long-running jobs."""
    created_folders: list[OwnFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table, by default in the shared folder, and read it back.

    This truncates the lineage, makes generated ids stable, and gives the optimizer accurate size
    statistics, so that it broadcasts the table only if it is actually small.
    """
    spark = rows.sparkSession
    location = location or create_scratch_folder(spark, "step")
    with tuned(spark):
        rows.write.mode("append").options(**NO_CRC_OPTIONS).parquet(location)
    return spark.read.schema(rows.schema).parquet(Folder(spark, location).literal())


def measured(
    rows: DataFrame, *aggregates: Column, location: str | None = None
) -> tuple:
    """Return `materialize(rows)` followed by the value of each aggregate, all computed in a single pass."""
    observation = Observation()
    metrics = {
        f"measure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    observed_df = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in metrics.items())
    )
    materialized_df = materialize(observed_df, location)
    metric_values = observation.get
    return materialized_df, *(metric_values[name] for name in metrics)


def compact_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce roughly `row_count` narrow rows before writing, to avoid one small file per partition."""
    return rows.coalesce(row_count // _NARROW_ROWS_PER_FILE + 1)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new subfolder of the shared folder and delete it on exit. Use it for tables as large as the job's input."""
    folder = get_shared_folder(spark).new_child("work")
    try:
        yield folder.path
    finally:
        folder.remove()
