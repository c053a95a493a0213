"""Parquet writers for data marts and partitioned tables.

Each task writes one file per table partition it has rows for, so callers should repartition first to avoid small files.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Container
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wayfold.sources import files
from wayfold.sources.workspace import drop_materialized, materialize


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the table at the path with the schema and column order of `df`. Also works if it has no data files."""
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at the path and return it as stored.

    If the path ends in `column=value`, as a `mart_folder` does, Spark stages the output and swaps it in on success.
    Otherwise, the existing table is left untouched until all new rows are materialized in the shared directory.
    """
    partition_match = re.fullmatch(r"(.+)/(\w+)=(\w+)/?", path)
    if not files.exists(df.sparkSession, path):
        df.write.parquet(path)
    elif partition_match and partition_match[2] not in df.columns:
        _swap_partition(df, *partition_match.groups())
    else:
        staged_df = materialize(df)
        staged_df.write.parquet(path, mode="overwrite")
        drop_materialized(staged_df)
    return read_with_schema_of(df, path)


def _swap_partition(df: DataFrame, table_path: str, column: str, value: str) -> None:
    """Overwrite a single partition, clearing it if `df` is empty.

    Dynamic overwrite is a no-op for empty input. Unchanged file names reveal this, as every write generates new ones.
    """
    partition_path = f"{table_path}/{column}={value}"
    existing_files = set(files.glob_paths(df.sparkSession, partition_path, "*"))
    overwrite_partitions(df.withColumn(column, lit(value)), table_path, column)
    if set(files.glob_paths(df.sparkSession, partition_path, "*")) == existing_files:
        df.limit(0).write.parquet(partition_path, mode="overwrite")


def mart_folder(output: str, name: str) -> str:
    """Return the path of the named mart under the output directory."""
    return f"{output}/mart={name}"


def publish_mart(df: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite a mart with plain Parquet that any reader can use, and return the published table."""
    return overwrite_table(df, mart_folder(output, name))


def append_partitions(df: DataFrame, path: str, column: str) -> None:
    """Append rows to a partitioned table.

    Hadoop commits all finished task output under the application attempt ID, which defaults to 0. A random
    ID prevents this write from committing output left behind by an earlier write that was killed.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.parquet(path, mode="append", partitionBy=column)


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions present in `df`."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=list(columns)
    )


def overwrite_days(
    df: DataFrame, path: str, column: str, days: Container[date]
) -> None:
    """Overwrite the given date partitions with the rows of `df`, clearing those that no longer have rows.

    `df` may read from the target table: no partition is replaced until all new rows are staged.
    """
    stored_days = [
        folder.rpartition("=")[2]
        for folder in files.glob_paths(df.sparkSession, path, f"{column}=*")
    ]
    days_to_replace = {
        day for day in map(date.fromisoformat, stored_days) if day in days
    }
    days_with_rows = (
        {row[column] for row in df.select(column).distinct().collect()}
        if days_to_replace
        else set()
    )
    overwrite_partitions(df, path, column)
    for day in sorted(days_to_replace - days_with_rows):
        df.drop(column).limit(0).write.parquet(
            f"{path}/{column}={day}", mode="overwrite"
        )
