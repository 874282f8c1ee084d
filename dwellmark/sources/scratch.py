"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dwellmark.sources import folders


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    folders.make_folder(spark, path)
    file_system, hadoop_path = folders.resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage as Parquet and read them back.

    Use this for reused results and to truncate lineage in iterative jobs. Unlike a cache, the
    table survives executor loss, and Spark plans downstream joins using its actual size.
    """
    return _stored(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit so long-running jobs do not accumulate them."""
    with temporary_folder(rows.sparkSession, label) as temp_dir:
        yield _stored(rows, temp_dir)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a :func:`scratch_folder` and delete it on context exit."""
    temp_dir = scratch_folder(spark, label)
    try:
        yield temp_dir
    finally:
        _delete_scratch_folder(spark, temp_dir)


def has_mounted_scratch(spark: SparkSession) -> bool:
    """Return whether scratch storage is available and tasks can access it through local file paths."""
    try:
        return folders.mounted_path(spark, _get_checkpoint_dir(spark)) is not None
    except RuntimeError:
        return False


class IterationCheckpointer:
    """Checkpoint each iteration of a loop, keeping only the latest to bound storage use."""

    def __init__(self, label: str):
        self._label = label
        self._own_folder = None

    def store(self, rows: DataFrame) -> DataFrame:
        """:func:`materialize` the next iteration, then delete the previous checkpoint, invalidating its DataFrame."""
        previous_dir, self._own_folder = self._own_folder, scratch_folder(
            rows.sparkSession, self._label
        )
        checkpointed_df = _stored(rows, self._own_folder)
        if previous_dir:
            _delete_scratch_folder(rows.sparkSession, previous_dir)
        return checkpointed_df


def _delete_scratch_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = folders.resolve(spark, own_folder)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dwellmark-"))
    return sc.getCheckpointDir()
