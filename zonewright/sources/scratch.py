"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from zonewright.errors import LoadError
from zonewright.sources.folders import Folder
from zonewright.sources.layout import Layout

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STEP_PREFIX = "zonewright-step"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise LoadError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="zonewright-"))
    return sc.getCheckpointDir()


def create_temporary_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder and return its path. It is deleted when the application exits."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    return f"{shared_folder.path}/{shared_folder.new_temporary(_STEP_PREFIX)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary storage and read it back. The files are kept until the application exits.

    This truncates lineage like ``checkpoint()``. Using Parquet also enables column pruning and gives Spark
    accurate size statistics for choosing broadcast joins.
    """
    return _materialize_to_folder(df, create_temporary_folder(df.sparkSession))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so that long-running streams do not accumulate files."""
    shared_folder = Folder(df.sparkSession, get_shared_folder(df.sparkSession))
    name = shared_folder.new_temporary(_STEP_PREFIX)
    try:
        yield _materialize_to_folder(df, f"{shared_folder.path}/{name}")
    finally:
        shared_folder.remove(name)


def _materialize_to_folder(df: DataFrame, folder: str) -> DataFrame:
    Layout().write(df, f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
