"""Corpus fixtures for tests that compare queries with reference implementations."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def supplied(corpus_dir: str) -> Callable[..., list[tuple]]:
    """Return a function that reads selected columns of a corpus table as row tuples."""

    def read_rows(table: str, *columns: str) -> list[tuple]:
        values = pq.read_table(
            f"{corpus_dir}/{table}.parquet", columns=list(columns)
        ).to_pydict()
        return list(zip(*values.values()))

    return read_rows
