"""Simulate a job crash by injecting a failure at a chosen file system rename."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from unittest.mock import patch

from footfall.sources.files import FileSystem


class InjectedFailure(Exception):
    """Raised to simulate a job crash."""


def run_with_rename_failure(fail_at: int, job: Callable[[], object]) -> bool:
    """Run `job`, failing every rename from index `fail_at` on. Return whether it was interrupted."""
    rename_counter = count()
    original_rename = FileSystem.rename

    def failing_rename(fs: FileSystem, source: str, target: str) -> None:
        if next(rename_counter) >= fail_at:
            raise InjectedFailure
        original_rename(fs, source, target)

    with patch.object(FileSystem, "rename", failing_rename):
        try:
            job()
        except InjectedFailure:
            return True
    return False
