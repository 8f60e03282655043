"""Checkpoints and scratch space on shared storage, where results survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()


def prepare_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="crashlens-")
            )
        return configured_dir or context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage, for jobs with no configured output directory."""
    return files.ScratchFolder(spark, prepare_checkpoint_dir(spark), purpose).path


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path on shared storage and delete it on exit."""
    scratch_dir = files.ScratchFolder(spark, prepare_checkpoint_dir(spark), purpose)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames as Parquet tables, which are deleted on exit.

    This suits large intermediate results: readers can prune columns, and a table's shuffle files
    are released as soon as it is written instead of at a later garbage collection.
    """
    step_counter = count()

    def write_scratch_table(rows: DataFrame) -> DataFrame:
        path = files.join(scratch_dir, f"step-{next(step_counter)}")
        previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            rows.write.parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
        return spark.read.schema(rows.schema).parquet(path)

    with scratch_folder(spark, purpose) as scratch_dir:
        yield write_scratch_table


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, for reuse by several consumers or a loop."""
    prepare_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
