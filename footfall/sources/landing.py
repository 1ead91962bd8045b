"""A feed's landing area for batches pending ingestion, and its archive."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import element_at, split
from pyspark.sql.types import StructType

from footfall.sources.event_files import read_events
from footfall.sources.files import FileSystem, read_parquet

SUCCESS_MARKER = "_SUCCESS"


def input_folder_name() -> Column:
    """Return the name of the folder that each row was read from."""
    return element_at(split("_metadata.file_path", "/"), -2)


class LandingArea:
    """A landing area with one Parquet folder per batch, ready once it has a `_SUCCESS` marker.

    If `schema` is given, batches are read as events. Otherwise the schema is inferred from the
    files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archive_path: str,
        schema: StructType | None,
    ):
        self.spark = spark
        self.path = path
        self.archive_path = archive_path
        self.schema = schema
        self.files = FileSystem(spark, path)

    def has_seen(self, batch_name: str) -> bool:
        """Return whether a batch has already landed and is either pending or archived."""
        return self._is_marked(batch_name) or self.files.exists(
            f"{self.archive_path}/{batch_name}"
        )

    def prepare(self, df: DataFrame) -> str:
        """Write a hidden staging folder with a success marker and return its path for renaming."""
        staging_path = f"{self.path}/_incoming/{uuid.uuid4().hex}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(staging_path)
        return staging_path

    def land(self, batch_name: str, df: DataFrame) -> None:
        """Write a batch to the landing area, unless one with that name has already landed."""
        if not self.has_seen(batch_name):
            self.files.move(self.prepare(df), f"{self.path}/{batch_name}")

    def ready(self) -> list[str]:
        """List the batches with a success marker; empty if the landing area doesn't exist."""
        return sorted(
            map(dirname, self.files.matching(self.path, f"*/{SUCCESS_MARKER}"))
        )

    def listing(self) -> list[tuple[str, dt.datetime, bool]]:
        """Return each batch's name, modification time, and whether it has a success marker."""
        return [
            (name, self.files.modified_at(f"{self.path}/{name}"), self._is_marked(name))
            for name in self.files.subfolders(self.path)
        ]

    def holding_files(self, batch_names: Sequence[str]) -> list[str]:
        """Filter `batch_names` to the batches that contain data files."""
        return [name for name in batch_names if self.files.names(f"{self.path}/{name}")]

    def read(self, batch_names: Sequence[str]) -> DataFrame:
        """Read the given batches."""
        return self._read(self.path, batch_names)

    def read_archive(self) -> DataFrame:
        """Read all archived batches."""
        return self._read(self.archive_path, self.files.names(self.archive_path))

    def archive_moves(self, batch_names: Sequence[str]) -> Mapping[str, str]:
        """Map each batch's landing path to its archive path, raising if a target already exists."""
        moves = {
            f"{self.path}/{name}": f"{self.archive_path}/{name}" for name in batch_names
        }
        for source, target in moves.items():
            if self.files.exists(target):
                raise FileExistsError(
                    f"{source} has the name of a folder that is already archived"
                )
        return moves

    def _read(self, base_path: str, batch_names: Sequence[str]) -> DataFrame:
        read_fn = read_parquet if self.schema is None else read_events
        return read_fn(
            self.spark, [f"{base_path}/{name}" for name in batch_names], self.schema
        )

    def _is_marked(self, batch_name: str) -> bool:
        return self.files.exists(f"{self.path}/{batch_name}/{SUCCESS_MARKER}")
