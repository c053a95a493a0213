"""Parquet tables written in numbered batches, for incremental and streaming jobs.

Each batch is written to its own directory and committed with a marker file. Readers only see committed batches, and a
committed batch is never reapplied. A job can therefore be interrupted at any point and safely replay its last batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wayfold.operators.narrowing import filter_by_any_column, filter_by_keys
from wayfold.sources import files

# Returns the history rows written before the given batch ID.
ReadHistory = Callable[[int], DataFrame]

_COMPLETE = "_COMPLETE"
# A slot is reused only when neither of the last two table versions depends on it.
_SPARE_SLOTS = 2


class AppendTable:
    """An append-only table that permanently stores each batch in its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(f"{schema_ddl}, batch BIGINT")
        self.columns = self._schema.fieldNames()[:-1]

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob_paths(self.spark, self.path, f"batch=*/{_COMPLETE}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, f"{self._folder(batch_id)}/{_COMPLETE}")

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not self.has(batch_id):
            df.selectExpr(*self.columns).write.parquet(
                self._folder(batch_id), mode="overwrite"
            )
            files.touch(self.spark, f"{self._folder(batch_id)}/{_COMPLETE}")
        return self.read_batches([batch_id]).drop("batch")

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the `batch` column."""
        if not batch_ids:
            return _empty_dataframe(self.spark, self._schema)
        return (
            self.spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class _CompactedTable:
    """Stores batches in a ring buffer of directories, so read cost and disk usage do not grow with the batch count.

    Every `snapshot_every`-th version is a full snapshot, and reads never go back past it. Keep that interval fixed
    for the lifetime of a table. Files are sorted by one column, so selective filters on it skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        sorted_by: str,
        snapshot_every: int = 16,
    ) -> None:
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(f"{schema_ddl}, batch BIGINT")
        self._sorted_by = sorted_by
        self._snapshot_every = snapshot_every

    def has_batch_before(self, batch_id: int) -> bool:
        """Return whether any batch was committed before the given recent batch."""
        return bool(self._live_folders(batch_id))

    def _compact(self, row_versions: DataFrame) -> DataFrame:
        """Reduce the rows of multiple batches to those that are still current."""
        return row_versions

    def _turns(self) -> dict[int, int]:
        """Map each committed batch ID still in the ring buffer to its table version."""
        markers = files.glob_paths(self._spark, self._path, f"slot-*/{_COMPLETE}-*")
        return {
            int(batch_id): int(version)
            for _, version, batch_id in (marker.rsplit("-", 2) for marker in markers)
        }

    def _folder(self, version: int) -> str:
        return f"{self._path}/slot-{version % (self._snapshot_every + _SPARE_SLOTS)}"

    def _live_folders(self, before: int | None) -> list[str]:
        latest = max(
            (
                v
                for batch_id, v in self._turns().items()
                if before is None or batch_id < before
            ),
            default=-1,
        )
        return [
            self._folder(v)
            for v in range(max(latest - latest % self._snapshot_every, 0), latest + 1)
        ]

    def _read(
        self, folders: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        if not folders:
            return _empty_dataframe(self._spark, self._schema)
        df = self._spark.read.schema(self._schema).parquet(*folders)
        return df if among is None else filter_by_keys(df, among, self._sorted_by)

    def _write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return only that batch's stored rows."""
        versions = self._turns()
        version = versions.get(batch_id, max(versions.values(), default=-1) + 1)
        if batch_id not in versions:
            if batch_id < max(versions, default=0):
                raise ValueError(
                    f"batch {batch_id} comes before those stored in {self._path}"
                )
            df = df.selectExpr(*self._schema.fieldNames()[:-1], f"{batch_id}L AS batch")
            if version and version % self._snapshot_every == 0:
                df = self._compact(
                    self._read(self._live_folders(batch_id)).unionByName(df)
                )
            df.sortWithinPartitions(self._sorted_by).write.parquet(
                self._folder(version), mode="overwrite"
            )
            files.touch(
                self._spark, f"{self._folder(version)}/{_COMPLETE}-{version}-{batch_id}"
            )
        return self._read([self._folder(version)]).filter(f"batch = {batch_id}")


class HistoryTable(_CompactedTable):
    """An append-only table for jobs that read only a small part of the history in each batch."""

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return self._schema.fieldNames()[:-1]

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        return self._write(batch_id, df).drop("batch")

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, or those written before a recent batch. `among` holds distinct keys to filter by."""
        return self._read(self._live_folders(before), among).drop("batch")

    def read_with_any(
        self, columns: Sequence[str], values: DataFrame, before: int
    ) -> DataFrame:
        """Read rows written before a recent batch, once per column that matches one of the distinct `values`."""
        return filter_by_any_column(self.read(before), columns, values)

    def since(self, start_batch_id: int, before: int) -> DataFrame:
        """Read from `start_batch_id` up to, but excluding, a recent batch. Predicate pushdown skips older files."""
        return (
            self._read(self._live_folders(before))
            .filter(f"batch >= {start_batch_id}")
            .drop("batch")
        )


class KeyedTable(_CompactedTable):
    """A merge-on-read table with one row per key that supports inserts, updates and deletes.

    Each batch stores only the changed rows, and reads select the latest version of each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ) -> None:
        super().__init__(
            spark, path, f"{schema_ddl}, deleted BOOLEAN", keys[0], snapshot_every
        )
        self.columns = self._schema.fieldNames()[:-2]
        self.keys = list(keys)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, or its state before a recent batch. `among` holds distinct key column values to filter by."""
        folders = self._live_folders(before)
        df = self._read(folders, among)
        return (
            self._compact(df) if len(folders) > 1 else df.filter("NOT deleted")
        ).select(*self.columns)

    def read_with_any(
        self, columns: Sequence[str], values: DataFrame, before: int
    ) -> DataFrame:
        """Read the state before a recent batch, keeping rows where any given key column is in the distinct `values`."""
        row_versions = filter_by_any_column(
            self._read(self._live_folders(before)), columns, values
        )
        return self._compact(row_versions).select(*self.columns)

    def keys_written(self, batch_id: int) -> DataFrame:
        """Return a superset of the keys that a recent batch inserted, updated or deleted. May contain duplicates."""
        paths = self._live_folders(batch_id + 1)
        # A snapshot batch keeps no tombstones, so any earlier key may have been deleted.
        return self._read(
            paths[-1:] if len(paths) > 1 else [*self._live_folders(batch_id), *paths]
        ).select(*self.keys)

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert rows by key and return them as stored."""
        return self._write(
            batch_id, df.selectExpr(*self.columns, "false AS deleted")
        ).select(*self.columns)

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Delete the rows whose `change_type` is 'removed' and upsert the others."""
        self._write(
            batch_id,
            changes.selectExpr(*self.columns, "change_type = 'removed' AS deleted"),
        )

    def _compact(self, row_versions: DataFrame) -> DataFrame:
        value_columns = ", ".join(
            name for name in self._schema.fieldNames() if name not in self.keys
        )
        latest_df = row_versions.groupBy(*self.keys).agg(
            expr(f"max_by(struct({value_columns}), batch) AS newest")
        )
        return latest_df.selectExpr(*self.keys, "newest.*").filter("NOT deleted")


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
