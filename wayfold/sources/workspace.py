"""Intermediate tables in the cluster's shared checkpoint directory.

Each process stores them in its own directory, which is deleted when its Spark application ends. Tables written inside
a `scratch_space` are deleted when the block exits, and loops call `drop_materialized` on results they no longer need.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wayfold.sources import files

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_process_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else the warehouse, which all executors share as well."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{_scratch_folder.get() or _get_process_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_process_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _process_folders:
        process_dir = f"{shared_dir}/wayfold-{uuid.uuid4().hex}"
        fs, hadoop_path = files.resolve_path(spark, process_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _process_folders[shared_dir] = process_dir
    return _process_folders[shared_dir]


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Place the block's work directories under a temporary directory that is deleted on exit.

    The block must write its results elsewhere: DataFrames that read its intermediate tables are invalid afterwards.
    """
    scratch_dir = new_work_folder(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        _remove_work_folder(spark, scratch_dir)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Eagerly write `df` to the shared directory and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics: later joins broadcast the table only if it really is small, and otherwise use a regular shuffle
    join whose skewed partitions adaptive query execution can split. `reader` is the session used to read the
    table back, and defaults to the session of `df`.
    """
    spark = reader or df.sparkSession
    path = new_work_folder(spark, "step")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_folders[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _table_folders:
            _remove_work_folder(df.sparkSession, _table_folders.pop(df))


def _remove_work_folder(spark: SparkSession, work_dir: str) -> None:
    fs, hadoop_path = files.resolve_path(spark, work_dir)
    fs.delete(hadoop_path, True)
