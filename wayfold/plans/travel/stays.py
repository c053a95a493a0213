"""Reports built on stays: home cities, relocations, trips and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, struct

from wayfold.operators import social, trails
from wayfold.operators.skew import KeySalter
from wayfold.operators.timeline import apply_over_timelines
from wayfold.operators.trails import HOME_MIN_DAYS
from wayfold.operators.zones import ZoneIndex
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize


def user_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Group each user's consecutive messages from the same city into stays.

    One row per user and stay, numbered from 0. Home cities, trips and routes are all derived from stays.
    """
    raw = RawLayer.in_folder(spark, folder)
    return trails.stays(
        trails.zoned_messages(raw.events(), ZoneIndex(raw.cities()))
    ).drop("last_seen")


def home_city(
    spark: SparkSession, folder: str, home_min_days: int = HOME_MIN_DAYS
) -> DataFrame:
    """Return the city of each user's latest long stay as their home city, omitting users without one."""
    return trails.find_home_cities(user_stays(spark, folder), home_min_days)


def find_hosts(stays: DataFrame, friends: DataFrame) -> DataFrame:
    """Return `user_id, host_id, city`, matching users away from home with friends currently at home in that city."""
    locations = stays.groupBy("user_id").agg(
        expr("max_by(city, stay_no) AS city"), trails.latest_home_city()
    )
    locations = materialize(locations.filter("home_city IS NOT NULL"))
    return (
        social.symmetrize_pairs(friends, "user_id", "host_id")
        .join(locations.filter("city != home_city"), "user_id")
        .join(
            locations.filter("city = home_city").selectExpr(
                "user_id AS host_id", "city"
            ),
            ["host_id", "city"],
        )
        .select("user_id", "host_id", "city")
    )


def hosts_for_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """List each traveller's two-way contacts who are at home in the city being visited."""
    return find_hosts(
        user_stays(spark, folder),
        social.mutual_contacts(RawLayer.in_folder(spark, folder).events()),
    )


def find_relocations(stays: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """Return each long stay that follows a long stay in another city.

    Short stays are filtered out before the per-user window is applied.
    """
    previous_stay = lag(struct("stay_no", "city", "end_date")).over(
        Window.partitionBy("user_id").orderBy("stay_no")
    )
    return (
        stays.filter(f"days >= {min_days}")
        .withColumn("former", previous_stay)
        .filter("former.city != city")
        .selectExpr(
            "user_id",
            "stay_no",
            "former.city AS from_city",
            "city AS to_city",
            "former.end_date AS left_on",
            "start_date AS arrived_on",
            "stay_no - former.stay_no - 1 AS stays_between",
        )
    )


def home_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Detect changes in each user's home city.

    One row per long stay that follows a long stay in another city.
    """
    return find_relocations(user_stays(spark, folder))


def find_trips(stays: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """Group consecutive stays outside the home city into trips, each starting with a departure from home."""
    stays = materialize(stays)
    users = stays.groupBy("user_id").agg(
        trails.latest_home_city(min_days), expr("max(stay_no) AS last_stay")
    )
    users_with_home = materialize(users.filter("home_city IS NOT NULL"))
    flagged_stays = (
        KeySalter(stays, ["user_id"])
        .look_up(stays, users_with_home)
        .selectExpr("*", "city = home_city AS at_home")
    )
    runs = apply_over_timelines(
        flagged_stays,
        ["user_id"],
        ["stay_no"],
        lambda df, timeline: timeline.with_run_number(df, "at_home"),
    )
    # Home and away runs alternate, so every second run after the first home run is a trip.
    return (
        runs.filter("NOT at_home AND run_no > 0")
        .groupBy("user_id", expr("(run_no + 1) DIV 2 AS trip_no"), "home_city")
        .agg(
            expr("sort_array(collect_list(struct(stay_no, city))).city AS route"),
            expr("min(start_date) AS start_date"),
            expr("max(end_date) AS end_date"),
            expr("every(stay_no < last_stay) AS returned"),
        )
    )


def trips_from_home(spark: SparkSession, folder: str) -> DataFrame:
    """List the trips that users made from their home city.

    One row per trip with its cities in order. `returned` is false while the user is still away.
    """
    return find_trips(user_stays(spark, folder))


def find_frequent_routes(stays: DataFrame, min_users: int = 2) -> DataFrame:
    """Return the three-city sequences travelled by at least `min_users` users, with their confidence."""
    # Explode each stay into the three trigrams that contain it, so no task needs a user's full history.
    city_trigrams = (
        stays.selectExpr(
            "user_id", "stay_no", "city", "explode(array(1, 2, 3)) AS stop"
        )
        .groupBy("user_id", expr("stay_no - stop AS passage"))
        .agg(
            *(
                expr(f"max(city) FILTER (WHERE stop = {stop}) AS city_{stop}")
                for stop in (1, 2, 3)
            )
        )
        .filter("city_1 IS NOT NULL AND city_3 IS NOT NULL")
    )
    return (
        city_trigrams.groupBy("city_1", "city_2", "city_3")
        .agg(expr("count(DISTINCT user_id) AS users"), expr("count(*) AS passages"))
        .selectExpr(
            "*",
            "passages / sum(passages) OVER (PARTITION BY city_1, city_2) AS confidence",
        )
        .filter(f"users >= {min_users}")
    )


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequently travelled three-city routes.

    One row per route with at least two users. `confidence` is the probability of the third city given the first two.
    """
    return find_frequent_routes(user_stays(spark, folder))
