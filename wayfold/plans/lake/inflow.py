"""Ingestion reports: automated high-volume senders and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfold.operators import social
from wayfold.operators.deliveries import filter_new_events
from wayfold.sources.raw import RawLayer
from wayfold.sources.workspace import materialize


def detect_spam_senders(
    events: DataFrame,
    median_multiplier: float = 20.0,
    min_daily_messages: float = 10.0,
    max_reply_rate: float = 0.5,
) -> DataFrame:
    """Return senders with a high message volume, a high daily rate and a low reply rate.

    Flagged senders have at least `median_multiplier` times the median message count, average at least
    `min_daily_messages` per active day, and the share of their recipients who reply is below `max_reply_rate`.
    Senders with no recipients have no reply rate and are never flagged.
    """
    senders = materialize(
        events.filter("message_from IS NOT NULL")
        .groupBy(expr("message_from AS user_id"), "date")
        .agg(expr("count(DISTINCT event_id) AS messages"))
        .groupBy("user_id")
        .agg(expr("sum(messages) AS messages"), expr("count(*) AS active_days"))
    )
    # The exact median keeps one counter per distinct message count: at most about sqrt(2n) for n messages.
    global_stats = senders.selectExpr(
        "struct(median(messages) AS median, sum(messages) AS messages)"
    ).scalar()
    outliers = senders.withColumn("everyone", global_stats).filter(
        f"messages >= {median_multiplier} * everyone.median"
    )
    reply_stats = (
        social.direct_messages(events)
        .groupBy(*social.PAIR_COLUMNS)
        .agg(expr("min(sender) AS one"), expr("max(sender) AS other"))
        .selectExpr(
            "explode(array_distinct(array(one, other))) AS user_id",
            "one != other AS mutual",
        )
        .groupBy("user_id")
        .agg(expr("count(*) AS recipients"), expr("count_if(mutual) AS answered"))
    )
    return (
        outliers.selectExpr(
            "user_id",
            "messages",
            "messages / everyone.messages AS message_share",
            "active_days",
        )
        .join(reply_stats, "user_id", "left")
        .fillna(0, ["recipients", "answered"])
        .filter(
            f"messages >= {min_daily_messages} * active_days AND answered < {max_reply_rate} * recipients"
        )
    )


def automated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely bot accounts, whose messages inflate the counts in the zone mart."""
    return detect_spam_senders(RawLayer.in_folder(spark, folder).events())


def late_arrival_stats(inbox: DataFrame, log: DataFrame) -> DataFrame:
    """For each delivery with new events, report how many predate the delivery date and how late they are."""
    new_events = filter_new_events(
        inbox.select("event_id", "delivered_on", "date"), log
    )
    return (
        new_events.groupBy(
            "delivered_on", expr("datediff(delivered_on, date) AS days_late")
        )
        .count()
        .groupBy("delivered_on")
        .agg(
            expr("sum(count) AS new_events"),
            expr("sum(if(days_late > 0, count, 0)) AS late_events"),
            expr("sum(if(days_late > 7, count, 0)) AS over_a_week_late"),
            expr("count_if(days_late > 0) AS days_reopened"),
            expr("greatest(max(days_late), 0) AS most_days_late"),
        )
    )


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report late-arriving events per delivery, showing how long published figures can still change."""
    raw = RawLayer.in_folder(spark, folder)
    return late_arrival_stats(raw.inbox(), raw.log())
