"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cabtally.sources import files
from cabtally.sources.parquet import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabtally-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder in shared storage that is deleted when the Spark application ends."""
    return files.make_temporary_folder(
        spark, shared_folder(spark), f"cabtally-{purpose}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving Catalyst accurate size statistics."""
    return _materialize(rows, f"{_get_step_folder(rows.sparkSession)}/{uuid4().hex}")


class IterationStore:
    """Scratch storage for an iterative job in which each iteration depends only on the previous one."""

    def __init__(self) -> None:
        self._remove_previous: Callable[[], object] = lambda: None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize the current iteration, then delete the previous iteration's output."""
        folder, cleanup = files.make_removable_folder(
            rows.sparkSession, _get_step_folder(rows.sparkSession), "pass"
        )
        materialized = _materialize(rows, f"{folder}/rows")
        self._remove_previous()
        self._remove_previous = cleanup
        return materialized


def _get_step_folder(spark: SparkSession) -> str:
    return _scoped_temp_folder.get() or create_scratch_folder(spark, "step")


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    write_parquet(rows, path, "error")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's `materialize` output on exit, so that streams do not accumulate intermediate files."""
    with files.staging_folder(spark, shared_folder(spark)) as folder:
        token = _scoped_temp_folder.set(folder)
        try:
            yield
        finally:
            _scoped_temp_folder.reset(token)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike a table, it preserves partitioning and row order within partitions."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
