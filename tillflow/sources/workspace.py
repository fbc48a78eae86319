"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import is_local
from tillflow.sources.filesystem import Folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path in the shared folder that `spark.checkpoint.dir` names."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back. The table is deleted when the application exits.

    Besides truncating lineage, this gives Spark accurate size statistics for the lookup side of a join, so it is
    broadcast only if it is small. Otherwise both sides are plain shuffles, the only plan shape in which adaptive
    query execution can split a skewed key across tasks.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    Folder(rows.sparkSession, path).remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows within a `with` block. Lost partitions are recomputed, and no files are left behind."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()
