"""Utilities for listing and renaming paths on any Hadoop-compatible file system."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from footfall.session import settings

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_MOVE_THREADS = 8
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


class FileSystem:
    """Wrapper for the Hadoop file system containing `anchor`. Handles metadata, not table data."""

    def __init__(self, spark: SparkSession, anchor: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(anchor).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> dt.datetime:
        millis = self._system.getFileStatus(self._path(path)).getModificationTime()
        return dt.datetime.fromtimestamp(millis / 1000, dt.UTC)

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List a folder's entries, except those Spark treats as hidden; empty if it is missing."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        names = map(basename, self._paths_of(self._system.listStatus(path)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return glob matches relative to `folder`, skipping hidden top-level entries."""
        glob = self._path(f"{escape_glob(folder)}/{pattern}")
        matches = self._paths_of(self._system.globStatus(glob))
        paths = (
            "/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in matches
        )
        return sorted(path for path in paths if not path.startswith(("_", ".")))

    def _paths_of(self, statuses) -> list[str]:
        """Return the paths of a FileStatus array, fetched from the JVM in one batch."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        wrapped_paths = getattr(self._jvm, "scala.Predef").genericWrapArray(paths)
        return wrapped_paths.mkString("\0").split("\0")

    def subfolders(self, folder: str) -> list[str]:
        return [
            name for name in self.names(folder) if self.is_folder(f"{folder}/{name}")
        ]

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename a path idempotently, without overwriting. The target's parent must exist."""
        target_path = self._path(target)
        if not self._system.exists(target_path):
            moved = self._system.rename(self._path(source), target_path)
            if not moved and (self.exists(source) or not self.exists(target)):
                raise OSError(f"can't move {source} to {target}")
        elif self.exists(source):
            raise FileExistsError(f"can't move {source}: {target} exists")

    def claim(self, folder: str, target: str) -> bool:
        """Try to move a folder unless `target` exists. Only one concurrent caller succeeds."""
        try:
            self.move(folder, target)
        except FileExistsError:
            return False
        # If the target was created concurrently, the rename nests the folder in it; roll that back.
        nested_path = f"{target}/{basename(folder)}"
        if self.exists(nested_path):
            self.rename(nested_path, folder)
            return False
        return True

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, creating the target's parent folders as needed."""
        self.make_folder(dirname(target))
        self.rename(source, target)

    def move_below(self, source: str, target: str, paths: Iterable[str]) -> None:
        """Move `paths`, given relative to `source`, to the same relative paths under `target`."""
        names_by_folder = defaultdict(list)
        for path in paths:
            names_by_folder[dirname(path)].append(basename(path))

        def move_folder_entries(folder: str) -> None:
            self.make_folder(f"{target}/{folder}")
            for name in names_by_folder[folder]:
                self.rename(f"{source}/{folder}/{name}", f"{target}/{folder}/{name}")

        with ThreadPoolExecutor(_FILE_MOVE_THREADS) as pool:
            list(pool.map(move_folder_entries, names_by_folder))

    def merge(self, source: str, target: str) -> None:
        """Move the contents of `source` into `target`, recursively merging common folders."""

        def iter_paths_to_move(folder: str) -> Iterator[str]:
            for name in self.names(f"{source}/{folder}"):
                if self.is_folder(f"{target}/{folder}{name}"):
                    yield from iter_paths_to_move(f"{folder}{name}/")
                else:
                    yield folder + name

        self.move_below(source, target, iter_paths_to_move(""))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType | None, **options: str
) -> DataFrame:
    """Read Parquet folders into one DataFrame, merging the file schemas if `schema` is None."""
    reader = (
        spark.read.option("mergeSchema", True)
        if schema is None
        else spark.read.schema(schema)
    )
    if not paths:
        return reader.parquet()
    # By default Spark starts a task for each folder it lists, which costs more than the listing.
    with settings(
        spark, {_LISTING_PARALLELISM_CONF: spark.sparkContext.defaultParallelism}
    ):
        return reader.options(**options).parquet(*paths)
