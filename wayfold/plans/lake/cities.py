"""Loading the city directory, and auditing its time zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfold.functions.times import local_time
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import overwrite_table
from wayfold.sources.workspace import new_work_folder


def write_city_directory(raw: RawLayer, output: str) -> DataFrame:
    """Write the parsed directory (in radians) to `cities`, and the raw values of unusable rows to `rejected`."""
    city_rows = raw.city_rows()
    rejected = city_rows.filter("NOT usable").selectExpr(
        "zone_id AS id", "city", "raw_lat AS lat", "raw_lng AS lng"
    )
    overwrite_table(rejected, f"{output}/rejected")
    directory = city_rows.selectExpr(
        "zone_id",
        "city",
        "if(usable, radians(lat), NULL) AS city_lat",
        "if(usable, radians(lon), NULL) AS city_lon",
        "timezone",
        "usable",
    )
    return overwrite_table(directory, f"{output}/cities")


def city_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the manually maintained city file into a typed table, and quarantine invalid rows for correction.

    One row per input row. Coordinates are in radians, and null unless the row is `usable`.
    """
    raw = RawLayer.in_folder(spark, folder).with_frozen_cities()
    return write_city_directory(raw, new_work_folder(spark, "city_directory"))


def audit_timezones(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count events per usable city whose local time or date differs between the short and full time zone maps."""
    timestamped_events = (
        events.filter("datetime IS NOT NULL")
        .select("event_id", "datetime", "lat", "lon")
        .distinct()
    )
    counts = (
        zones.assign(timestamped_events)
        .withColumns(
            {
                "by_full": local_time("datetime"),
                "by_short": local_time("datetime", "short_timezone"),
            }
        )
        .groupBy("zone_id")
        .agg(
            expr("count(*) AS events"),
            expr("count_if(by_full != by_short) AS time_differs"),
            expr(
                "count_if(CAST(by_full AS DATE) != CAST(by_short AS DATE)) AS day_differs"
            ),
        )
    )
    cities = zones.cities.selectExpr(
        "zone_id", "city", "mapped", "timezone AS full_timezone", "short_timezone"
    )
    return cities.join(counts, "zone_id", "left").fillna(0)


def timezone_map_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count local time errors caused by recommendations using only the major cities' time zones.

    One row per usable city. `mapped` is false if the name is in neither map, often because of a typo.
    """
    raw = RawLayer.in_folder(spark, folder)
    return audit_timezones(raw.events(), ZoneIndex(raw.cities()))
