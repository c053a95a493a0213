"""Read the nested Parquet event log and flatten it for the operators."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfold.functions.kinds import actor
from wayfold.sources import files, schemas


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. A bound of `None` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range ends on {self.last}, before its first day {self.first}"
            )

    @classmethod
    def only(cls, day: date) -> DateRange:
        """Return a range covering a single day."""
        return cls(day, day)

    @classmethod
    def before(cls, day: date) -> DateRange:
        """Return a range covering all dates strictly before `day`."""
        return cls(last=day - timedelta(days=1))

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def condition(self, column: str = "date") -> Column:
        """Build a range predicate directly on the column, so that partition pruning applies."""
        bounds = [(">=", self.first), ("<=", self.last)]
        return expr(
            " AND ".join(f"{column} {op} DATE '{day}'" for op, day in bounds if day)
            or "true"
        )


ALL_DAYS = DateRange()


def read_log(
    spark: SparkSession, path: str, date_range: DateRange = ALL_DAYS
) -> DataFrame:
    """Read the nested log with its declared schema. `date` can be a data column or a partition column."""
    return (
        spark.read.schema(schemas.EVENT_LOG)
        .parquet(path)
        .filter(date_range.condition())
    )


def stream_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the nested log from the Parquet files that arrive at the path."""
    reader = spark.readStream.schema(schemas.EVENT_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_folder(spark, path):
        return reader.parquet(path)
    # The file source accepts directories and glob patterns, but not a plain path to a single file.
    folder, _, filename = path.rpartition("/")
    return reader.parquet(f"{folder or '.'}/{{{filename}}}")


def flatten(log_df: DataFrame) -> DataFrame:
    """Flatten the `event` struct and add `actor`. Spark prunes the nested fields that a job does not use."""
    return (
        log_df.select("*", "event.*")
        .drop("event", "message")
        .withColumn("actor", actor())
    )
