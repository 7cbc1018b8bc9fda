"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


@cache
def _get_run_dir(spark: SparkSession, shared: str) -> str:
    return files.TemporaryFolder(spark, shared).path


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this run's scratch directory, deleted on application exit."""
    scratch_dir = _scoped_scratch_dir.get() or _get_run_dir(
        spark, get_checkpoint_dir(spark)
    )
    return f"{scratch_dir}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch tables on exit. Intended for long-running applications."""
    with closing(
        files.TemporaryFolder(spark, get_checkpoint_dir(spark))
    ) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir.path)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, but also allows column pruning downstream and
    gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
