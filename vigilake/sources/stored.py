"""Plain Parquet tables whose writes can be retried after a failure without losing or duplicating rows.

Every write is idempotent per run id. Rows are modified by a *swap* of data files: the new files are staged, the
list of files they replace is journaled, and only then are files moved. The next reader or writer completes any
interrupted swap. Replaced files are retained, not deleted. A table supports only one writer at a time.

    <root>/...                             data files, readable by any Parquet reader
    <root>/_staging/<swap>/...             staged files waiting to be moved into the table
    <root>/_retired/swap=<swap>/...        files replaced by a swap
    <root>/_journal/pending/<run id>       a committed swap; moved to `swaps` once it has been applied
    <root>/_journal/appends/<run id>/...   an append's start marker and its completion marker with the row count
"""

import json
import re
import secrets
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql.functions import col, count, lit, substring_index
from pyspark.sql.types import StructType

from vigilake.session import SMALL_SCAN_SETTINGS, partitioned_write_settings, tuned
from vigilake.sources.folders import NO_CRC_OPTIONS, Folder

# A row's physical location: its file, as a URI relative to the table root, and its row index in that file.
ROW_LOCATION_COLUMNS = ("stored_file", "stored_row")

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")
_BEGUN, _FINISHED = "begun", "finished-with-"

AcceptanceCheck = Callable[[DataFrame], bool]


def generate_run_id() -> str:
    """Generate a random id for a run that has no explicit one."""
    return uuid.uuid4().hex


def validate_run_id(run_id: str) -> str:
    """Return the run id, raising ValueError if it is not safe to use in a file name."""
    if not _RUN_ID_PATTERN.fullmatch(run_id):
        raise ValueError(
            f"{run_id!r} becomes part of a file name, so it must match {_RUN_ID_PATTERN.pattern}"
        )
    return run_id


def get_data_files(placed: DataFrame) -> list[str]:
    """Collect the data files containing the given rows. The result is never larger than Spark's own file listing."""
    return sorted(
        unquote(uri) for (uri,) in placed.select("stored_file").distinct().collect()
    )


class StoredTable:
    """A table in a single folder that supports appends and replacing some or all of its data files."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.retired = self.root / "_retired"
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self._journal = self.root / "_journal"
        self._depth = len(self.partition_by) + 1

    def read(self, placed: bool = False) -> DataFrame:
        """Read a snapshot, with `ROW_LOCATION_COLUMNS` if `placed`. It excludes later appends, and a swap invalidates it."""
        self._finish_swaps()
        return self._scan(self.root, placed=placed)

    def files(self) -> list[str]:
        """List the data files, relative to the table root."""
        self._finish_swaps()
        return self.root.visible_files(self._depth)

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given data files with their schemas merged and `ROW_LOCATION_COLUMNS` added."""
        with tuned(self.spark):
            merged_df = self.spark.read.parquet(
                *((self.root / name).literal() for name in files), mergeSchema=True
            )
        return self.widened(merged_df.schema)._scan(self.root, files, placed=True)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions whose values occur in `rows`. Files in other partitions are not even listed."""
        self._finish_swaps()
        key = self.partition_by[0]
        folders = {
            unquote(name.partition("=")[2]): name
            for name in self.root.names()
            if name.startswith(f"{key}=")
        }
        partition_values = (
            rows.select(key).filter(col(key).isin(list(folders))).distinct().collect()
            if folders
            else []
        )
        return self._scan(self.root, [folders[value] for (value,) in partition_values])

    def appended_by(self, run_id: str) -> int | None:
        """Return the number of rows a run appended, or None if its append has not completed."""
        completion_markers = [
            name
            for name in self._marks_of(run_id).names()
            if name.startswith(_FINISHED)
        ]
        return (
            int(completion_markers[0].removeprefix(_FINISHED))
            if completion_markers
            else None
        )

    def read_appended(self, run_id: str) -> DataFrame:
        """Read the rows a run appended, including any replaced since. Only that run's files are opened."""
        self._finish_swaps()
        run_filter = {"pathGlobFilter": f"{validate_run_id(run_id)}.part-*"}
        folders = [self.root, self.retired] if self.retired.exists() else [self.root]
        return reduce(
            DataFrame.union, (self._scan(folder, **run_filter) for folder in folders)
        )

    def widened(self, schema: StructType) -> "StoredTable":
        """Return this table with its read schema extended by any new columns in `schema`."""
        new_fields = [field for field in schema if field.name not in self.schema.names]
        return type(self)(
            self.spark,
            self.root.path,
            StructType([*self.schema, *new_fields]),
            self.partition_by,
        )

    def with_stored_columns(self) -> "StoredTable":
        """Return this table with its read schema extended by the merged schema of all its data files."""
        if self.read().isEmpty():
            return self
        with tuned(self.spark):
            return self.widened(
                self.spark.read.parquet(self.root.literal(), mergeSchema=True).schema
            )

    def append(self, rows: DataFrame, run_id: str) -> int:
        """Append a run's rows idempotently and return the row count. A retry writes only the missing rows."""
        if (row_count := self.appended_by(run_id)) is not None:
            return row_count

        markers = self._marks_of(run_id)
        row_count = 0
        observation = Observation()
        if markers.exists():
            existing_df = (
                self.widened(rows.schema).read_appended(run_id).select(*rows.columns)
            )
            if row_count := existing_df.count():
                rows = rows.exceptAll(existing_df)

        markers.mark(_BEGUN)
        self._write(
            self.balanced(rows).observe(observation, count("*").alias("rows")),
            self.root,
            run_id,
        )
        row_count += observation.get["rows"]
        markers.mark(f"{_FINISHED}{row_count}")
        return row_count

    def append_any(self, rows: DataFrame, run_id: str) -> int:
        """Like `append`, but avoid writing an empty file.

        Partitioned writes never produce one. Unpartitioned writes first check for empty input, which either
        stops at the first row or runs instead of the write.
        """
        if (
            not self.partition_by
            and not self._marks_of(run_id).exists()
            and rows.isEmpty()
        ):
            return 0
        return self.append(rows, run_id)

    def swapped_by(self, run_id: str) -> bool:
        """Return whether the run has completed its swap."""
        self._finish_swaps()
        return (self._journal / f"swaps/{validate_run_id(run_id)}").exists()

    def swap(
        self,
        outgoing: Sequence[str],
        rows: DataFrame,
        run_id: str,
        accept: AcceptanceCheck | None = None,
    ) -> bool:
        """Replace the `outgoing` data files with `rows`, preserving their order and partitioning. Idempotent per run.

        `accept` validates the staged rows. If it rejects them, the table is unchanged and False is returned.
        New files are moved in before old ones are moved out, so readers never miss rows.
        """
        if self.swapped_by(run_id):
            return True
        staging = (self.root / "_staging").new_child(run_id)
        self._write(rows, staging, "swapped")
        if accept and not accept(self._scan(staging)):
            staging.remove()
            return False
        if not self.root.holds_all(outgoing):
            raise self._changed_meanwhile()

        staging.write_text(
            run_id, json.dumps({"swap": staging.name, "outgoing": list(outgoing)})
        )
        staging.move_files([run_id], self._journal / "pending")
        self._finish_swaps()
        staging.remove()
        return True

    def replace(
        self, rows: DataFrame, run_id: str, accept: AcceptanceCheck | None = None
    ) -> bool:
        """Overwrite the table with `rows` through a `swap` of all its data files."""
        outgoing = self.files()

        def accept_unless_changed(staged_df: DataFrame) -> bool:
            accepted = accept(staged_df)
            if self.files() != outgoing:
                raise self._changed_meanwhile()
            return accepted

        return self.swap(outgoing, rows, run_id, accept and accept_unless_changed)

    def remove(self, placed: DataFrame, run_id: str) -> None:
        """Delete the rows identified by `ROW_LOCATION_COLUMNS`, rewriting only the affected files. Idempotent per run."""
        if not self.swapped_by(run_id) and (files := get_data_files(placed)):
            remaining_df = self.read_files(files).join(
                placed.select(*ROW_LOCATION_COLUMNS),
                list(ROW_LOCATION_COLUMNS),
                "left_anti",
            )
            self.swap(
                files, self.balanced(remaining_df.drop(*ROW_LOCATION_COLUMNS)), run_id
            )

    def consolidate(self) -> None:
        """Compact the small files left by repeated appends."""
        if files := self.files():
            self.swap(
                files,
                self.balanced(self.read_files(files).drop(*ROW_LOCATION_COLUMNS)),
                generate_run_id(),
            )

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
        return rows.hint("rebalance", *self.partition_by)

    def _finish_swaps(self) -> None:
        pending = self._journal / "pending"
        for run_id in pending.names():
            # A reader may race with the writer here. Each file is moved by whichever reaches it first.
            if (journal_entry := pending.read_text(run_id)) is None:
                continue
            plan = json.loads(journal_entry)
            staging = self.root / f"_staging/{plan['swap']}"
            staging.move_files(staging.visible_files(self._depth), self.root)
            self.root.move_files(
                plan["outgoing"],
                self.retired / f"swap={plan['swap']}",
                suffix=".retired",
            )
            pending.move_files([run_id], self._journal / "swaps")

    def _changed_meanwhile(self) -> RuntimeError:
        return RuntimeError(f"Another job has changed {self.root.path} in the meantime")

    def _marks_of(self, run_id: str) -> Folder:
        return self._journal / f"appends/{validate_run_id(run_id)}"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet").option("compression", "snappy")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _write(self, rows: DataFrame, folder: Folder, prefix: str) -> None:
        writer = (
            self._writer(rows)
            .options(**NO_CRC_OPTIONS)
            .option("mapreduce.output.basename", f"{prefix}.part")
            # A unique attempt id makes the committer ignore task output left by a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(30) + 1)
        )
        spark = rows.sparkSession
        with tuned(
            spark,
            SMALL_SCAN_SETTINGS
            | (partitioned_write_settings(spark) if self.partition_by else {}),
        ):
            writer.save(folder.path, mode="append", partitionBy=list(self.partition_by))

    def _scan(
        self,
        base: Folder,
        subpaths: Sequence[str] = ("",),
        placed: bool = False,
        **options: str,
    ) -> DataFrame:
        if not subpaths or not base.exists():
            data_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            location_columns = [
                lit(None).cast(dtype).alias(name)
                for name, dtype in zip(ROW_LOCATION_COLUMNS, ("string", "bigint"))
            ]
            return (
                self.spark.range(1)
                .select(*data_columns, *location_columns * placed)
                .limit(0)
            )

        # The explicit schema prevents a partition value such as `0047` from being inferred as a number.
        reader = (
            self._reader().schema(self.schema).options(basePath=base.path, **options)
        )
        with tuned(self.spark):
            df = reader.load([(base / subpath).literal() for subpath in subpaths])
        if not placed:
            return df.select(*self.schema.names)
        file_column = substring_index("_metadata.file_path", "/", -self._depth).alias(
            "stored_file"
        )
        return df.select(
            *self.schema.names,
            file_column,
            col("_metadata.row_index").alias("stored_row"),
        )
