"""Manually maintained city and place reference tables (directories), and the city-to-time-zone mapping."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StructType

from wayfold.functions.geo import is_located
from wayfold.sources import schemas

DEFAULT_TIMEZONE = "Australia/Sydney"

# Time zones of Australian cities, used when no time zone table is given. `short_timezone` maps only the major cities.
CITIES_BY_TIMEZONE = {
    "Australia/Sydney": ("Sydney", "Newcastle", "Wollongong", "Central Coast"),
    "Australia/Melbourne": ("Melbourne", "Geelong", "Ballarat"),
    "Australia/Brisbane": (
        "Brisbane",
        "Gold Coast",
        "Rockhampton",
        "Townsville",
        "Cairns",
    ),
    "Australia/Adelaide": ("Adelaide",),
    "Australia/Perth": ("Perth",),
    "Australia/Darwin": ("Darwin",),
    "Australia/Hobart": ("Hobart",),
    "Australia/Canberra": ("Canberra",),
}
MAJOR_CITIES = ("Sydney", "Melbourne", "Brisbane", "Perth", "Adelaide")

_CSV_OPTIONS = {"sep": ";", "header": True, "escape": '"'}
_CELL_PATTERN = '(?:(?:"[^"]*+")++|[^";]*+)'
_ROW_PATTERN = rf"\A{_CELL_PATTERN}(?:;{_CELL_PATTERN})*+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def is_parquet(path: str) -> bool:
    """Return whether the path has a `.parquet` extension."""
    return path.rstrip("/").endswith(".parquet")


def read_directory(
    spark: SparkSession, path: str, schema: StructType, large: bool = False
) -> DataFrame:
    """Read a reference table as strings from a semicolon-delimited CSV with a header, or from a `.parquet` copy.

    A CSV with multiline fields can only be read by a single task. With `large`, the file is first scanned for such
    fields and is read in parallel if it has none.
    """
    reader = spark.read.schema(schema)
    if is_parquet(path):
        return reader.parquet(path)
    is_splittable = (
        large
        and spark.read.text(path).filter(~col("value").rlike(_ROW_PATTERN)).isEmpty()
    )
    # With a null marker that never occurs in the data, an empty field is null but a quoted empty string is preserved.
    return reader.csv(
        path,
        **_CSV_OPTIONS,
        multiLine=not is_splittable,
        enforceSchema=False,
        nullValue="\0",
    )


def read_directory_schema(spark: SparkSession, path: str) -> StructType:
    """Return the actual schema of a reference file."""
    return (
        spark.read.parquet(path)
        if is_parquet(path)
        else spark.read.csv(path, **_CSV_OPTIONS)
    ).schema


def write_directory(raw_df: DataFrame, path: str) -> None:
    """Write string columns in the reference CSV format, preserving leading and trailing whitespace."""
    raw_df.write.csv(
        path,
        mode="overwrite",
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_timezones(spark: SparkSession, path: str | None) -> DataFrame:
    """Read `city, timezone, major` from Parquet, or use the built-in Australian mapping if no path is given."""
    if path:
        return spark.read.schema(schemas.TIMEZONES).parquet(path)
    rows = [
        {"city": city, "timezone": timezone, "major": city in MAJOR_CITIES}
        for timezone, cities in CITIES_BY_TIMEZONE.items()
        for city in cities
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def parse_degrees(column: str) -> Column:
    """Parse a number with a decimal comma or point. Return null for any other text, including 'NaN'."""
    normalized = translate(trim(column), ",", ".")
    return when(normalized.rlike(_DECIMAL_PATTERN), normalized.try_cast("double"))


def format_degrees(column: str) -> Column:
    """Format degrees with a decimal comma, as in the reference files."""
    return translate(format_string("%.6f", column), ".", ",")


def _with_position(raw_df: DataFrame, name_column: str) -> DataFrame:
    parsed_df = raw_df.withColumnsRenamed(
        {"lat": "raw_lat", "lng": "raw_lng"}
    ).withColumns({"lat": parse_degrees("raw_lat"), "lon": parse_degrees("raw_lng")})
    return parsed_df.withColumn(
        "usable", coalesce(col(name_column).isNotNull() & is_located(), lit(False))
    )


def parse_cities(raw_df: DataFrame, timezones: DataFrame) -> DataFrame:
    """Return every city row with its raw values, `lat` and `lon` in degrees, a `usable` flag and its time zones.

    `timezone` uses the full mapping, while `short_timezone` maps only the major cities. `mapped` indicates whether
    the city has a time zone entry. The join requires an exact match on the city name.
    """
    return (
        _with_position(raw_df, "city")
        .join(timezones, "city", "left")
        .selectExpr(
            "id AS zone_id",
            "city",
            "lat",
            "lon",
            "usable",
            "timezone IS NOT NULL AS mapped",
            f"coalesce(timezone, '{DEFAULT_TIMEZONE}') AS timezone",
            f"if(major, timezone, '{DEFAULT_TIMEZONE}') AS short_timezone",
            "raw_lat",
            "raw_lng",
        )
    )


def usable_places(raw_df: DataFrame) -> DataFrame:
    """Return `place_id, place, lat, lon` for places with a name and valid coordinates."""
    return (
        _with_position(raw_df, "place")
        .filter("usable")
        .selectExpr("id AS place_id", "place", "lat", "lon")
    )
