"""Zone audience reports: population, residents and visitors, retention cohorts and top channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from wayfold.functions.geo import is_located
from wayfold.functions.times import month_start, week_start
from wayfold.operators import social, trails
from wayfold.operators.ranking import last_per_group, top_n_per_group
from wayfold.operators.totals import count_daily_active_spans
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.zones.attribution import first_zones, last_zones
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize


def daily_population(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count users per zone for each day of the event log, based on their last located message as of that day."""
    messages = events.filter("message_from IS NOT NULL").filter(is_located())
    last_daily_messages = last_per_group(
        messages.select("message_from", "date", "datetime", "event_id", "lat", "lon"),
        ["message_from", "date"],
        ["datetime", "event_id"],
    )
    # With one row per user and day, the size of each window partition is bounded by the number of days.
    spans = zones.assign(last_daily_messages).selectExpr(
        "zone_id",
        "date",
        "lead(date) OVER (PARTITION BY message_from ORDER BY date) AS users",
        "date_add(date, 1) AS seen_that_day",
    )
    daily_counts = count_daily_active_spans(
        spans, "zone_id", last_day=events.agg(F.max("date")).scalar()
    )
    return daily_counts.select("date", "zone_id", "users", "seen_that_day")


def zone_daily_population(spark: SparkSession, folder: str) -> DataFrame:
    """Report each zone's daily population, counting users in their last known zone.

    One row per day and non-empty zone. A user's zone is carried forward through any number of inactive days.
    """
    raw = RawLayer.in_folder(spark, folder)
    return daily_population(raw.events(), ZoneIndex(raw.cities()))


def senders_by_home(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count senders per month and city name, split into residents, visitors and those with no known home city."""
    messages = materialize(trails.zoned_messages(events, zones).distinct())
    home_cities = trails.find_home_cities(trails.stays(messages))
    return (
        messages.groupBy("user_id", month_start().alias("month"), "city")
        .count()
        .join(home_cities, "user_id", "left")
        .groupBy("month", "city")
        .agg(
            expr("count_if(home_city = city) AS residents"),
            expr("count_if(home_city != city) AS visitors"),
            expr("count_if(home_city IS NULL) AS no_home"),
            expr(
                "sum(if(home_city != city, count, 0)) / sum(count) AS visitor_message_share"
            ),
        )
    )


def residents_and_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each city's activity comes from visitors.

    One row per month and city name. Home cities match those of the user mart computed over the full event log.
    """
    raw = RawLayer.in_folder(spark, folder)
    return senders_by_home(raw.events(), ZoneIndex(raw.cities()))


def cohort_retention(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Compute weekly retention for cohorts defined by first-seen zone and week. Activity in any location counts."""
    cohorts = first_zones(events, zones).select(
        "user_id", "zone_id", week_start("first_date").alias("cohort_week")
    )
    active_weeks = events.select(
        expr("actor AS user_id"), week_start().alias("week")
    ).distinct()
    # Every member is active in the cohort's first week, so the maximum weekly count equals the cohort size.
    cohort_size_sql = "max(count) OVER (PARTITION BY zone_id, cohort_week)"
    return (
        active_weeks.join(cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "zone_id",
            "cohort_week",
            expr("CAST(datediff(week, cohort_week) / 7 AS INT) AS weeks_since"),
        )
        .count()
        .selectExpr(
            "zone_id",
            "cohort_week",
            "weeks_since",
            f"{cohort_size_sql} AS cohort_size",
            "count AS active_users",
        )
        .selectExpr("*", "active_users / cohort_size AS retention")
    )


def zone_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the weekly retention of each zone's new users.

    One row per zone, cohort week and activity week with at least one active cohort member.
    """
    raw = RawLayer.in_folder(spark, folder)
    return cohort_retention(raw.events(), ZoneIndex(raw.cities()))


def top_channels(events: DataFrame, zones: ZoneIndex, top_n: int = 10) -> DataFrame:
    """Return the `top_n` channels by subscribers last seen in each zone, with their lift relative to all zones."""
    users = materialize(last_zones(events, zones).select("user_id", "zone_id"))
    zone_sizes = materialize(
        users.groupBy("zone_id").agg(expr("count(*) AS zone_users"))
    )
    subscriber_counts = (
        social.subscriptions(events)
        .join(users, "user_id")
        .groupBy("zone_id", "channel_id")
        .agg(expr("count(*) AS subscribers"))
        .selectExpr(
            "*", "sum(subscribers) OVER (PARTITION BY channel_id) AS all_subscribers"
        )
    )
    return (
        top_n_per_group(
            subscriber_counts, ["zone_id"], [desc("subscribers"), "channel_id"], top_n
        )
        .join(zone_sizes, "zone_id")
        .withColumn("all_users", zone_sizes.agg(F.sum("zone_users")).scalar())
        .withColumn(
            "lift", expr("(subscribers / zone_users) / (all_subscribers / all_users)")
        )
        .select("zone_id", "rank", "channel_id", "subscribers", "lift")
    )


def zone_top_channels(spark: SparkSession, folder: str) -> DataFrame:
    """List each zone's top ten channels by subscriber count.

    A `lift` above 1 means the channel is more popular in that zone than among all located users.
    """
    raw = RawLayer.in_folder(spark, folder)
    return top_channels(raw.events(), ZoneIndex(raw.cities()))


def top_zone_per_channel(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return each channel's subscriber count, zone count and top zone, over subscribers with a last known position."""
    return (
        social.subscriptions(events)
        .join(last_zones(events, zones), "user_id")
        .groupBy("channel_id", "zone_id")
        .count()
        .groupBy("channel_id")
        .agg(
            expr("sum(count) AS subscribers"),
            expr("count(*) AS zones"),
            expr("min(struct(-count, zone_id)).zone_id AS main_zone_id"),
            expr("max(count) / sum(count) AS main_zone_share"),
        )
    )


def channel_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how local each channel is by the share of its subscribers in its top zone."""
    raw = RawLayer.in_folder(spark, folder)
    return top_zone_per_channel(raw.events(), ZoneIndex(raw.cities()))
