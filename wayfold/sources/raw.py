"""The raw layer: a job's input paths and a standard reader for each input."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayfold.sources import directories, files, schemas
from wayfold.sources.events import ALL_DAYS, DateRange, flatten, read_log
from wayfold.sources.workspace import new_work_folder


@dataclass(frozen=True)
class RawLayer:
    """Paths to the raw inputs. A job only needs paths for the inputs it reads."""

    spark: SparkSession
    events_path: str | None = None
    cities_path: str | None = None
    timezones_path: str | None = None
    places_path: str | None = None
    inbox_path: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, input_dir: str) -> RawLayer:
        """Discover inputs by their default file names, preferring a reference table's CSV over its Parquet copy."""

        def find_input(*filenames: str) -> str | None:
            paths = (
                f"{str(input_dir).rstrip('/')}/{filename}" for filename in filenames
            )
            return next((path for path in paths if files.exists(spark, path)), None)

        return cls(
            spark,
            events_path=find_input("geo_events.parquet"),
            cities_path=find_input("geo_cities.csv", "geo_cities.parquet"),
            timezones_path=find_input("city_timezones.parquet"),
            places_path=find_input("geo_places.csv", "geo_places.parquet"),
            inbox_path=find_input("event_inbox.parquet"),
        )

    def path_of(self, table: str) -> str:
        """Return the path of `events`, `cities`, `places` or `inbox`. Raise if none was given or found."""
        path = getattr(self, f"{table}_path")
        if path is None:
            raise FileNotFoundError(f"the raw layer has no {table}")
        return path

    def log(self, date_range: DateRange = ALL_DAYS) -> DataFrame:
        """Read the nested event log as stored, including duplicates."""
        self.check_log()
        return read_log(self.spark, self.path_of("events"), date_range)

    def events(self, date_range: DateRange = ALL_DAYS) -> DataFrame:
        """Read the flattened event log, including duplicates."""
        return flatten(self.log(date_range))

    def inbox(self) -> DataFrame:
        """Read the nested events awaiting ingestion into the log."""
        schemas.check_schema(
            self._stored_schema("inbox", schemas.INBOX),
            schemas.INBOX,
            self.path_of("inbox"),
        )
        return self.spark.read.schema(schemas.INBOX).parquet(self.path_of("inbox"))

    def city_cells(self) -> DataFrame:
        """Read the city reference table as unparsed strings."""
        return directories.read_directory(
            self.spark, self.path_of("cities"), schemas.CITY_FILE
        )

    def city_rows(self) -> DataFrame:
        """Return all parsed city rows, including unusable ones."""
        return directories.parse_cities(
            self.city_cells(),
            directories.read_timezones(self.spark, self.timezones_path),
        )

    def cities(self) -> DataFrame:
        """Return `zone_id, city, lat, lon, mapped, timezone, short_timezone` for the usable cities."""
        return self.city_rows().filter("usable").drop("usable", "raw_lat", "raw_lng")

    def places(self) -> DataFrame:
        """Return `place_id, place, lat, lon` for the usable places."""
        raw_df = directories.read_directory(
            self.spark, self.path_of("places"), schemas.PLACE_FILE, large=True
        )
        return directories.usable_places(raw_df)

    def check_log(self) -> None:
        """Validate the event log schema, since a plain read would silently return nulls for a missing field."""
        path = self.path_of("events")
        actual_schema = self._log_schema
        if "event_id" not in actual_schema.names:
            raise schemas.SchemaMismatch(
                f"{path}: event_id is missing; give the log ids with `wayfold import-log`"
            )
        schemas.check_schema(actual_schema, schemas.EVENT_LOG, path)

    def check_cities(self) -> None:
        """Validate that the city reference table has all required columns."""
        path = self.path_of("cities")
        schemas.check_schema(
            directories.read_directory_schema(self.spark, path), schemas.CITY_FILE, path
        )

    def check_output(self, output: str) -> None:
        """Raise if the output directory contains an input, since overwriting the directory would delete it."""
        for path in (
            self.events_path,
            self.cities_path,
            self.timezones_path,
            self.places_path,
            self.inbox_path,
        ):
            if path and files.contains_path(self.spark, output, path):
                raise ValueError(f"the output {output} holds the input {path}")

    def with_frozen_cities(self) -> RawLayer:
        """Return a copy that reads a snapshot of the city file, which is edited manually and may change mid-run."""
        snapshot_path = new_work_folder(self.spark, "cities") + ".csv"
        directories.write_directory(self.city_cells(), snapshot_path)
        return replace(self, cities_path=snapshot_path)

    @cached_property
    def _log_schema(self) -> StructType:
        return self._stored_schema("events", schemas.EVENT_LOG)

    def _stored_schema(self, table: str, expected_schema: StructType) -> StructType:
        """Infer the schema from the table's files, falling back to `expected_schema` if it has no files yet."""
        try:
            return self.spark.read.parquet(self.path_of(table)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return expected_schema
