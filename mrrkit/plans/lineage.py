"""Materialising intermediate tables in the session's checkpoint folder.

A DataFrame that one job reads several times, or that must not be recomputed
from a table the job is about to overwrite, is written once as Parquet under
``spark.checkpoint.dir`` and read back. Unlike ``Dataset.checkpoint`` this
computes the rows once (a reliable RDD checkpoint recomputes them to write
the files), and the files live on the shared storage the cluster names, so a
lost executor never forces a recomputation from the raw exports.

Each table is removed when the application ends; a job that knows it is done
with one, such as a micro-batch, wraps its work in :func:`releasing`.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mrrkit.session import ensure_checkpoint_dir


class _OpenBlocks(threading.local):
    """Tables written by the :func:`releasing` blocks that this thread has open, innermost last."""

    def __init__(self):
        self.written: list[list[tuple[SparkSession, str]]] = []


_open_blocks = _OpenBlocks()


def _file_system(spark: SparkSession, path: str):
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at ``path``, in whichever file system it names."""
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once under the checkpoint folder and return it read back."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/mrrkit-tables/{label}-{uuid.uuid4().hex}"
    fs, target = _file_system(spark, path)
    fs.deleteOnExit(target)
    if _open_blocks.written:
        _open_blocks.written[-1].append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing():
    """Remove the tables that :func:`materialize` writes inside this block when it ends.

    For jobs that have stored their result by then; nothing read lazily from
    such a table may outlive the block.
    """
    written: list[tuple[SparkSession, str]] = []
    _open_blocks.written.append(written)
    try:
        yield
    finally:
        _open_blocks.written.pop()
        for spark, path in written:
            fs, target = _file_system(spark, path)
            fs.delete(target, True)
