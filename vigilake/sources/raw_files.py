"""List, inspect and read raw zone files inside Spark tasks.

Spark's file sources skip empty files and names starting with `_` or `.`, infer compression from the extension,
fail the whole scan on one corrupt file, and never detect overwritten files. Any of these could lose a delivery,
so raw files are represented as a DataFrame of paths, which tasks open through Arrow file systems.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, sequence, struct, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from vigilake.sources.folders import Folder

# Serialize the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Uncompressed files are divided into splits of this size, which tasks can read in parallel.
SPLIT_BYTES = 4 * 2**20

MODIFIED_DURING_READ_ERROR = "was written again while it was being read"

# Magic bytes of each compression format.
_COMPRESSION_SIGNATURES = {
    "gzip": rb"\x1f\x8b",
    "bz2": rb"BZh[1-9]1AY&SY",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}
# Magic bytes of the hidden checksum sidecar that Hadoop creates for each file it writes to disk.
_CHECKSUM_FILE_SIGNATURE = b"crc\0"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_BYTES_PER_TASK = 128 * 2**20
_FILE_OPEN_COST_BYTES = 512 * 2**10
_PARALLEL_LISTING_THRESHOLD = 32
_INITIAL_READ_BYTES = 2**16

# Matches an optional BOM, blank lines, the header (group 1), its line ending (group 2) and any whitespace after it.
_HEADER_PATTERN = re.compile(
    rb"(?:\xef\xbb\xbf)?+(?: *+[\r\n])*+([^\r\n]*+)(\r\n|\r|\n|)[ \r\n]*+"
)
_LINE_END_PATTERN = re.compile(rb"\r\n|\r|\n")

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)
_INSPECTION_SCHEMA = pa.schema(
    {
        "size_bytes": pa.int64(),
        "modified_ns": pa.int64(),
        "compression": pa.string(),
        "header_line": pa.string(),
        "body_start": pa.int64(),
        "has_records": pa.bool_(),
        "read_error": pa.string(),
    }
)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list a file, folder or glob, returning each file's `path`, `size_bytes` and `modified_ns`."""
    folders, fs_cache, files = Folder(spark, location).matches(), FileSystemCache(), []
    if not folders:
        raise FileNotFoundError(f"There is nothing at {location}")
    while 0 < len(folders) <= _PARALLEL_LISTING_THRESHOLD:
        entries = [
            entry
            for folder in folders
            for entry in fs_cache.entries(folder, recursive=False)
        ]
        files += [entry for entry in entries if entry["is_file"]]
        folders = [entry["path"] for entry in entries if not entry["is_file"]]

    def list_recursively(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs_cache = FileSystemCache()
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            descendants = task_fs_cache.entries(folder, recursive=True)
            yield pa.RecordBatch.from_pylist(
                [entry for entry in descendants if entry["is_file"]], _LISTING_SCHEMA
            )

    files_df = spark.createDataFrame(pa.Table.from_pylist(files, _LISTING_SCHEMA))
    if not folders:
        return files_df
    return files_df.union(
        spark.createDataFrame(pa.table({"path": folders})).mapInArrow(
            list_recursively, files_df.schema
        )
    )


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Inspect the file at each row's `path` and add or refresh its metadata columns.

    `size_bytes` and `modified_ns` are null if the file does not exist. `read_error` explains why a file is
    unreadable; compressed files are read in full to detect corruption. For other files, only the beginning
    is read, to get `header_line`, `body_start` and `has_records`.
    """
    passthrough_df = files_df.drop(*_INSPECTION_SCHEMA.names)

    def inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            rows = [_inspect_file(fs_cache, path) for path in batch["path"].to_pylist()]
            metadata = pa.RecordBatch.from_pylist(rows, _INSPECTION_SCHEMA)
            yield pa.RecordBatch.from_arrays(
                batch.columns + metadata.columns,
                batch.schema.names + _INSPECTION_SCHEMA.names,
            )

    return passthrough_df.mapInArrow(
        inspect_batches,
        StructType([*passthrough_df.schema, *from_arrow_schema(_INSPECTION_SCHEMA)]),
    )


def read_blocks(
    files_df: DataFrame,
    passthrough_columns: Sequence[str],
    file_count: int,
    total_bytes: int,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the text after each inspected file's header as `block`s of whole lines, with the passthrough columns.

    Only the split metadata is repartitioned, so file contents are never shuffled.
    """
    offsets = sequence("body_start", col("size_bytes") - 1, lit(split_bytes))
    start = explode(
        when(col("compression").isNull(), offsets).otherwise(array("body_start"))
    ).alias("start")
    splits_df = files_df.select(
        *passthrough_columns,
        struct("path", "size_bytes", "modified_ns", "compression").alias("file"),
        start,
    )
    parallelism = min(
        files_df.sparkSession.sparkContext.defaultParallelism,
        file_count + total_bytes // split_bytes,
    )
    num_partitions = max(
        parallelism,
        (total_bytes + file_count * _FILE_OPEN_COST_BYTES) // _BYTES_PER_TASK + 1,
    )

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            splits = enumerate(
                zip(batch["file"].to_pylist(), batch["start"].to_pylist())
            )
            indexed_blocks = (
                (i, block)
                for i, split in splits
                for block in _read_split_blocks(fs_cache, *split, split_bytes)
            )
            for row_indices, blocks in _batch_blocks(indexed_blocks, split_bytes):
                yield batch.select(passthrough_columns).take(row_indices).append_column(
                    "block", pa.array(blocks, pa.binary())
                )

    schema = StructType(list(files_df.select(*passthrough_columns).schema)).add(
        "block", "binary"
    )
    return (
        splits_df.repartition(num_partitions)
        .mapInArrow(read_splits, schema)
        .withColumn("block", col("block").cast("string"))
    )


class FileSystemCache:
    """Resolves absolute Hadoop URIs to Arrow file systems, connecting to each file system only once."""

    def __init__(self):
        self._connected: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Return the file system for a URI and the path in that file system's format."""
        scheme, authority, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
        ).groups("")
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root_uri not in self._connected:
            self._connected[root_uri] = fs.FileSystem.from_uri(root_uri)
        file_system, base_path = self._connected[root_uri]
        return file_system, base_path.rstrip("/") + path

    def entries(self, uri: str, recursive: bool) -> list[dict]:
        """List a folder's files and subfolders, or return a single entry if the URI is a file."""
        file_system, path = self.resolve(uri)
        path_info = file_system.get_file_info(path)
        selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        return [
            {
                "path": uri + info.path[len(path) :],
                "is_file": info.is_file,
                **_get_file_version(info),
            }
            for info in (
                [path_info]
                if path_info.is_file
                else file_system.get_file_info(selector)
            )
        ]


def _get_file_version(info: fs.FileInfo) -> dict:
    return (
        {"size_bytes": info.size, "modified_ns": info.mtime_ns} if info.is_file else {}
    )


def _inspect_file(fs_cache: FileSystemCache, uri: str | None) -> dict:
    if uri is None:
        return {}
    file_system, path = fs_cache.resolve(uri)
    if not (version := _get_file_version(file_system.get_file_info(path))):
        return {}
    try:
        with file_system.open_input_file(path) as file:
            magic = file.read(16)
            if magic.startswith(_CHECKSUM_FILE_SIGNATURE):
                return version | {"has_records": False}
            file.seek(0)
            compression = next(
                (
                    name
                    for name, signature in _COMPRESSION_SIGNATURES.items()
                    if re.match(signature, magic)
                ),
                None,
            )
            return version | (
                _inspect_compressed_file(file, compression)
                if compression
                else _read_header(file)
            )
    except PermissionError as error:
        return version | {"read_error": str(error)}


def _read_header(stream: pa.NativeFile) -> dict:
    buffer = stream.read(_INITIAL_READ_BYTES)
    while (match := _HEADER_PATTERN.match(buffer)).end() == len(buffer) and (
        chunk := stream.read(len(buffer) + 1)
    ):
        buffer += chunk
    header_line = match[1].decode(errors="replace")
    return {
        "header_line": header_line,
        "body_start": match.end(2),
        "has_records": match.end() < len(buffer),
    }


def _inspect_compressed_file(file: pa.NativeFile, compression: str) -> dict:
    try:
        stream = pa.CompressedInputStream(file, compression)
        header_info = _read_header(stream)
        while stream.read(SPLIT_BYTES):
            pass
        return header_info | {"compression": compression}
    except OSError as error:
        return {"read_error": str(error)}


def _read_split_blocks(
    fs_cache: FileSystemCache, metadata: dict, start: int, split_bytes: int
) -> Iterator[bytes]:
    """Yield the lines that start in one split of an uncompressed file, or all data lines of a compressed file."""
    file_system, path = fs_cache.resolve(metadata["path"])
    try:
        with file_system.open_input_file(path) as file:
            if metadata["compression"]:
                yield from _read_decompressed_blocks(
                    pa.CompressedInputStream(file, metadata["compression"]),
                    start,
                    split_bytes,
                )
            else:
                block_start = _find_next_line_start(file, start)
                block_end = _find_next_line_start(file, start + split_bytes)
                yield file.read_at(block_end - block_start, block_start)
    finally:
        if _get_file_version(file_system.get_file_info(path)) != {
            name: metadata[name] for name in ("size_bytes", "modified_ns")
        }:
            raise OSError(f"{metadata['path']} {MODIFIED_DURING_READ_ERROR}")


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after `offset`, or the file size if there is none."""
    while offset < file.size():
        chunk = file.read_at(_INITIAL_READ_BYTES + 1, offset - 1)
        if (
            line_end := _LINE_END_PATTERN.search(chunk)
        ) and line_end.start() < _INITIAL_READ_BYTES:
            return offset - 1 + line_end.end()
        offset += _INITIAL_READ_BYTES
    return file.size()


def _read_decompressed_blocks(
    stream: pa.NativeFile, start: int, chunk_bytes: int
) -> Iterator[bytes]:
    stream.read(start)
    buffer = b""
    while chunk := stream.read(chunk_bytes):
        buffer += chunk
        # A trailing carriage return may be the first byte of a CRLF.
        block_end = max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
        yield buffer[:block_end]
        buffer = buffer[block_end:]
    yield buffer


def _batch_blocks(
    indexed_blocks: Iterable[tuple[int, bytes]], target_bytes: int
) -> Iterator[tuple[list[int], list[bytes]]]:
    row_indices, batch, batch_bytes = [], [], 0
    for row_index, block in indexed_blocks:
        row_indices.append(row_index)
        batch.append(block)
        if (batch_bytes := batch_bytes + len(block)) >= target_bytes:
            yield row_indices, batch
            row_indices, batch, batch_bytes = [], [], 0
    if row_indices:
        yield row_indices, batch
