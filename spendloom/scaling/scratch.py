"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spendloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage and return it with its lineage truncated."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but backed by Parquet files. Use this for iterative joins.

    A checkpoint retains its plan's size estimate, and joins multiply estimates. In a loop, their digit count
    grows exponentially until planning takes longer than execution. Reading from files resets the estimate to
    the actual size. Parquet's compression and column pruning also suit large results.
    The files are deleted when Spark exits.
    """
    return _write_scratch(rows)[1]


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`checkpoint_to_parquet`, but delete the files on context exit. Use this in streaming jobs."""
    folder, materialized_df = _write_scratch(rows)
    try:
        yield materialized_df
    finally:
        folder.delete()


def _write_scratch(rows: DataFrame) -> tuple[Folder, DataFrame]:
    folder = Folder(rows.sparkSession, new_scratch_dir(rows.sparkSession, "scratch"))
    rows.write.parquet(folder.path)
    folder.delete_on_exit()
    return folder, rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
