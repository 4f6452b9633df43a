"""Failure injection for simulating interrupted writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql.readwriter import DataFrameWriter


class Crash(RuntimeError):
    """A simulated failure injected by a test."""


@contextmanager
def crashing_write(path_part: str) -> Iterator[None]:
    """Fail Parquet writes to paths containing `path_part`, leaving data files but no _SUCCESS marker."""
    original_write = DataFrameWriter.parquet

    def write_and_crash(writer: DataFrameWriter, path: str, **options: object) -> None:
        original_write(writer, path, **options)
        if f"/{path_part}" in path:
            Path(path, "_SUCCESS").unlink()
            raise Crash(path)

    with patch.object(DataFrameWriter, "parquet", write_and_crash):
        yield
