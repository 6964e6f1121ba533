"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hearthstat.sources import folders
from hearthstat.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Without the setting it is a folder for this application on Spark's default file system. A
    cluster whose default file system is each machine's own disk is refused.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    shared_dir = folders.qualify(spark, f"/tmp/hearthstat-{sc.applicationId}")
    if shared_dir.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", sc.master
    ):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return shared_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return posixpath.join(
        shared_folder(spark), "hearthstat", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, for plans that read them repeatedly.

    Sets the SparkContext's checkpoint directory to the shared directory if it is unset.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint_reliably``, but as a Parquet table.

    This enables column and partition pruning, and gives Spark accurate size statistics for
    choosing broadcast joins. Shuffle files produced while building the table are cleaned up.
    """
    spark = rows.sparkSession
    with _eager_shuffle_cleanup(spark):
        return write_table(rows, new_folder(spark, "staged"), partition_by)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when an action ends, not at a later garbage collection.

    With concurrent threads, only the thread that enabled the setting disables it again.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
