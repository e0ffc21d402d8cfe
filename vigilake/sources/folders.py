"""Directory operations on any file system that the Spark session can access."""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Write options. Parquet pages have their own checksums, so on a local or mounted disk the `.crc`
# sidecar that Hadoop writes for each data file only doubles the file count.
NO_CRC_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_MAX_CONCURRENT_CALLS = 16


@dataclass(frozen=True)
class Folder:
    """A path or URI that supports listing, creating and moving files, but not deleting them."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self.hadoop()
        file_system.mkdirs(path)

    def new_child(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        child = OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        child.create()
        return child

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return [
            entry.rpartition("/")[2]
            for entry in self._paths_of(file_system.listStatus(path))
        ]

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the sorted absolute paths."""
        file_system, path = self.hadoop()
        statuses = file_system.globStatus(path)
        return [] if statuses is None else self._paths_of(statuses)

    def visible_files(self, depth: int) -> list[str]:
        """List the relative paths with exactly `depth` components, none of which starts with `_` or `.`."""
        pattern = Folder(self.spark, self.literal()) / "/".join(["[^_.]*"] * depth)
        return ["/".join(path.split("/")[-depth:]) for path in pattern.matches()]

    def holds_all(self, names: Sequence[str]) -> bool:
        """Return whether all the given relative paths exist."""
        file_system = self.hadoop()[0]
        make_path = self._path_maker()
        return all(
            _map_concurrently(lambda name: file_system.exists(make_path(name)), names)
        )

    def move_files(
        self, names: Sequence[str], target: "Folder", suffix: str = ""
    ) -> None:
        """Move files to the same relative paths under `target`, skipping any that were already moved."""
        file_system = self.hadoop()[0]
        make_source_path = self._path_maker()
        make_target_path = target._path_maker()

        def move(name: str) -> None:
            source, cause = make_source_path(name), None
            try:
                if file_system.rename(source, make_target_path(name + suffix)):
                    return
            except Py4JJavaError as error:
                cause = error
            if file_system.exists(source):
                raise OSError(
                    f"Could not move {name} from {self.path} to {target.path}"
                ) from cause

        _map_concurrently(
            lambda parent: file_system.mkdirs(make_target_path(parent)),
            {name.rpartition("/")[0] for name in names},
        )
        _map_concurrently(move, names)

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not exist. An empty file cannot be partially written."""
        file_system, path = (self / name).hadoop()
        file_system.createNewFile(path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        file_system, path = (self / name).hadoop()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        file_system, path = (self / name).hadoop()
        try:
            with closing(file_system.open(path)) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError:
            if file_system.exists(path):
                raise
            return None

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def literal(self) -> str:
        """Return the path with glob metacharacters escaped."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    def hadoop(self):
        """Return the Hadoop `FileSystem` and `Path` for this folder."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _path_maker(self) -> Callable:
        java_path = self._java("org.apache.hadoop.fs.Path")
        return lambda name: java_path((self / name).path)

    def _paths_of(self, statuses) -> list[str]:
        # Join the paths in the JVM to fetch them in one Py4J call instead of three per entry.
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("scala.Predef").genericWrapArray(entries).mkString("\0")
        return sorted(entry for entry in joined.split("\0") if entry)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class OwnFolder(Folder):
    """A folder created by this run with `new_child`. These are the only folders a run may delete."""

    def remove(self) -> None:
        file_system, path = self.hadoop()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        file_system, path = self.hadoop()
        file_system.deleteOnExit(path)


def _map_concurrently(func: Callable, items: Iterable) -> list:
    """Apply `func` to each item, using a thread pool for larger inputs because file system calls are I/O-bound."""
    items = list(items)
    if len(items) < _MAX_CONCURRENT_CALLS:
        return list(map(func, items))
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))
