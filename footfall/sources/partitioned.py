"""Hive-style partitioned Parquet tables with crash-safe, retryable writes.

Spark's native append duplicates rows when a job is retried, and its partition overwrite loses the
existing rows if it is interrupted mid-commit. Writes therefore follow a three-step commit protocol:

1. Stage: Spark writes the new rows under `_pending/<change>`, which readers ignore.
2. Commit: a manifest lists the files to retire and any folders to move. Writing it commits an
   append. A rewrite commits by renaming its folder to the next version in `_rewrites`, which only
   one job can do. A concurrent job tries the following version, or fails if the partitions overlap.
3. Publish: the staged files are renamed into the table.

Step 3 is idempotent, and the job's next run completes it if it was interrupted. Nothing is deleted:
replaced files move to `_retired` and are never read again, while `_history` and `_rewrites` hold
the commit metadata. The file system must support atomic renames. A single job may append to a table
while others rewrite it.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from footfall.schemas import build_schema
from footfall.sources.files import FileSystem, read_parquet

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_REWRITE = "rewrite"
_MANIFEST, _DONE = "manifest.json", "done"
# The characters that Spark percent-encodes in partition folder names.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class RewriteConflict(RuntimeError):
    """A concurrent job modified partitions after this job read them. Nothing was committed."""


def new_change_id(label: str) -> str:
    """Generate a unique change ID prefixed with `label`."""
    return f"{label}-{uuid.uuid4().hex}"


def is_written_by(change_id: str) -> Column:
    """Return a predicate matching the table rows written by the given change."""
    return col("_metadata.file_name").startswith(f"{change_id}-")


def folder_name(column: str, value: object) -> str:
    """Return the escaped `column=value` folder name that Spark uses for a partition value."""
    if value is None or value == "":
        return f"{column}={DEFAULT_PARTITION}"
    return f"{column}=" + PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )


def retired_folders(fs: FileSystem, root: str, table_glob: str) -> Iterator[str]:
    """Yield the `_retired` folders that are safe to delete in tables matching `table_glob`."""
    for path in fs.matching(root, f"{table_glob}/_retired/*"):
        table, _, version = path.rsplit("/", 2)
        if fs.exists(f"{root}/{table}/_rewrites/{version}/{_DONE}"):
            yield f"{root}/{path}"


class PartitionedTable:
    """A Parquet table at `path`. If `schema` is None, it is inferred from the data files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: StructType,
        schema: StructType | None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._files = FileSystem(spark, path)
        self._schema = None
        if schema is not None:
            extra_fields = [
                field for field in partition_by if field.name not in schema.names
            ]
            self._schema = build_schema(schema, StructType(extra_fields))

    def read(self, partitions: Iterable[Sequence[object]] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, treating missing partitions as empty.

        Passing partitions, or just their leading values, avoids listing files in other partitions.
        The DataFrame is pinned to the files that exist at call time. Raises RuntimeError if the
        partitions are being rewritten, rather than exposing a partial rewrite.
        """
        return self.read_folders(
            None if partitions is None else self.folders_of(partitions)
        )

    def read_folders(self, folders: Collection[str] | None) -> DataFrame:
        """Like `read`, but with partitions given as paths relative to the table root."""
        version = self._version()
        completed_version = version if self._is_done(version) else version - 1
        names = self._files.names(self.path) if folders is None else sorted(folders)
        paths = [
            path for name in names if self._files.exists(path := f"{self.path}/{name}")
        ]
        df = self.scan(
            paths, self._schema if paths else self._schema or self.partition_by
        )
        for concurrent_version in range(completed_version + 1, self._version() + 1):
            if self._touches(concurrent_version, folders):
                raise RuntimeError(
                    f"{self.path} is being changed by rewrite {concurrent_version}; read it again "
                    "later, and if that job has stopped, run it again or call finish_rewrites()"
                )
        return df

    def folders(self) -> list[str]:
        """List all partition paths relative to the table root."""
        return self._partitions_in(self.path)

    def folders_of(self, partitions: Iterable[Sequence[object]]) -> list[str]:
        columns = self.partition_by.names
        return sorted(
            {"/".join(map(folder_name, columns, values)) for values in partitions}
        )

    def append(
        self,
        rows: DataFrame,
        change_id: str | None = None,
        then_move: Mapping[str, str] | None = None,
        cluster: bool = True,
    ) -> str:
        """Append rows and return the change ID. Appends are idempotent per change ID.

        The folders in `then_move` are moved to their targets if and only if the append commits.
        With `cluster`, rows are shuffled by partition to avoid small files; adaptive query
        execution splits partitions that are too large for one task.
        """
        self.finish_appends()
        change_id = change_id or new_change_id("append")
        if not self._files.exists(f"{self.path}/_history/{change_id}"):
            self._prepare(change_id, rows, [], then_move, cluster)
            self._finish_append(change_id)
        return change_id

    def replace(
        self,
        old_files: Sequence[str],
        rows: DataFrame,
        read_version: int,
        then_move: Mapping[str, str] | None = None,
        cluster: bool = True,
        **write_options: object,
    ) -> None:
        """Replace `old_files`, given as `inputFiles()` URIs, with `rows`, which may read from them.

        `read_version` is the version returned by `finish_rewrites` before the files were read. If a
        later rewrite modified any of the same partitions, this raises RewriteConflict and leaves
        the table unchanged.
        """
        change_id = new_change_id(_REWRITE)
        retire = [self._relative(file) for file in old_files]
        partitions = self._prepare(
            change_id, rows, retire, then_move, cluster, **write_options
        )
        if not all(self._files.exists(f"{self.path}/{file}") for file in retire):
            raise RewriteConflict(
                f"files of {self.path} were replaced after they were read"
            )
        version = read_version + 1
        while not self._files.claim(self._pending(change_id), self._rewrite(version)):
            if self._touches(version, partitions):
                raise RewriteConflict(
                    f"rewrite {version} changed the same part of {self.path}"
                )
            self._finish_rewrite(version)
            version += 1
        self._finish_rewrite(version)

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Iterable[Sequence[object]] | None = None,
        cluster: bool = True,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `rows`.

        A target partition that receives no new rows is emptied.
        """
        version = self.finish_rewrites()
        self.replace(self.read(partitions).inputFiles(), rows, version, cluster=cluster)

    def finish_appends(self) -> None:
        """Publish any appends that an earlier run committed but did not complete."""
        for change_id in self._files.names(f"{self.path}/_pending"):
            is_committed = self._files.exists(f"{self._pending(change_id)}/{_MANIFEST}")
            if is_committed and not change_id.startswith(_REWRITE):
                self._finish_append(change_id)

    def finish_rewrites(self) -> int:
        """Complete the latest rewrite if it was interrupted, and return its version."""
        version = self._version()
        self._finish_rewrite(version)
        return version

    def with_partition_columns(self, rows: DataFrame) -> DataFrame:
        """Return the rows to write. Override to add derived partition columns."""
        return rows

    def scan(self, paths: list[str], schema: StructType | None) -> DataFrame:
        """Read the files under `paths`. Override to map other file schemas to the table schema."""
        df = read_parquet(self.spark, paths, schema, basePath=self.path)
        return df if schema is None else df.select(*schema.names)

    def _relative(self, file_uri: str) -> str:
        return unquote("/".join(file_uri.split("/")[-len(self.partition_by) - 1 :]))

    def _partitions_in(self, folder: str) -> list[str]:
        pattern = "/".join(f"{column}=*" for column in self.partition_by.names)
        return self._files.matching(folder, pattern) if pattern else [""]

    def _pending(self, change_id: str) -> str:
        return f"{self.path}/_pending/{change_id}"

    def _rewrite(self, version: int) -> str:
        return f"{self.path}/_rewrites/{version:010d}"

    def _retired(self, version: int) -> str:
        return f"{self.path}/_retired/{version:010d}"

    def _manifest(self, folder: str) -> dict:
        return json.loads(self._files.read_text(f"{folder}/{_MANIFEST}"))

    def _version(self) -> int:
        """Return the latest committed version. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._rewrite(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return version

    def _is_done(self, version: int) -> bool:
        return not version or self._files.exists(f"{self._rewrite(version)}/{_DONE}")

    def _touches(self, version: int, folders: Collection[str] | None) -> bool:
        prefixes = (
            ("",) if folders is None else tuple(f"{folder}/" for folder in folders)
        )
        changed_partitions = self._manifest(self._rewrite(version))["partitions"]
        return any(
            f"{partition}/".startswith(prefixes) for partition in changed_partitions
        )

    def _prepare(
        self,
        change_id: str,
        rows: DataFrame,
        retire: Sequence[str],
        then_move: Mapping[str, str] | None,
        cluster: bool,
        **write_options: object,
    ) -> list[str]:
        """Stage a change's rows, write its manifest, and return the affected partitions."""
        rows = self.with_partition_columns(rows)
        if self._schema is not None:
            rows = rows.to(self._schema)
        if cluster:
            rows = rows.hint("rebalance", *self.partition_by.names)
        # Stage each attempt in its own folder so output from a failed attempt is never published.
        staging_dir = self._pending(change_id)
        attempt_id = new_change_id("rows")
        (
            rows.write.options(**write_options)
            .option("mapreduce.output.basename", change_id)
            .partitionBy(*self.partition_by.names)
            .parquet(f"{staging_dir}/{attempt_id}")
        )
        partitions = sorted(
            {*map(dirname, retire), *self._partitions_in(f"{staging_dir}/{attempt_id}")}
        )
        manifest = {"rows": attempt_id, "retire": retire, "partitions": partitions}
        manifest["then_move"] = dict(then_move or {})
        self._files.write_text(f"{staging_dir}/{_MANIFEST}", json.dumps(manifest))
        return partitions

    def _bring_in(self, folder: str, manifest: dict) -> None:
        self._files.merge(f"{folder}/{manifest['rows']}", self.path)
        for source, target in manifest["then_move"].items():
            self._files.move(source, target)

    def _finish_append(self, change_id: str) -> None:
        staging_dir = self._pending(change_id)
        self._bring_in(staging_dir, self._manifest(staging_dir))
        self._files.move(staging_dir, f"{self.path}/_history/{change_id}")

    def _finish_rewrite(self, version: int) -> None:
        if not self._is_done(version):
            rewrite_dir = self._rewrite(version)
            manifest = self._manifest(rewrite_dir)
            self._files.move_below(
                self.path, self._retired(version), manifest["retire"]
            )
            self._bring_in(rewrite_dir, manifest)
            self._files.make_folder(f"{rewrite_dir}/{_DONE}")
