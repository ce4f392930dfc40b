"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import filesystem
from tallyhouse.session import is_single_node

# Maps each materialized DataFrame to its path. release() deletes only these directories, which this run created.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_single_node(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tallyhouse/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back. The files remain until released or the application exits.

    Besides truncating lineage, this gives the optimizer accurate size statistics and enables column pruning.
    """
    path = new_scratch_path(rows.sparkSession, label)
    materialized = _write_and_reload(rows, path)
    fs, hadoop_path = filesystem.resolve_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    _folders[materialized] = path
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Call only when nothing will read them again."""
    for df in dfs:
        fs, hadoop_path = filesystem.resolve_path(df.sparkSession, _folders.pop(df))
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    path = new_scratch_path(rows.sparkSession, label)
    try:
        yield _write_and_reload(rows, path)
    finally:
        fs, hadoop_path = filesystem.resolve_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
