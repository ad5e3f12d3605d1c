"""Scratch storage for intermediate results that must survive executor loss.

Results are stored in the shared folder configured by `spark.checkpoint.dir`. This module only
deletes folders that `new_folder` created in the same application.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from thermotill.storage.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="thermotill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique shared folder that is deleted when the application exits."""
    path = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = Files(spark).locate(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. Best for narrow results read in full."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet, enabling column pruning and accurate size statistics."""
    spark = frame.sparkSession
    return _materialize_to_parquet(spark, frame, new_folder(spark, "rows"))


@contextmanager
def held(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame, read it back with `spark`, and delete the files on context exit."""
    folder = new_folder(spark, "held")
    try:
        yield _materialize_to_parquet(spark, frame, folder)
    finally:
        fs, hadoop_path = Files(spark).locate(folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _materialize_to_parquet(
    spark: SparkSession, frame: DataFrame, folder: str
) -> DataFrame:
    frame.write.parquet(f"{folder}/rows", compression="zstd")
    return spark.read.schema(frame.schema).parquet(f"{folder}/rows")
