"""Event type and actor expressions. An event can match several types or none."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def actor() -> Column:
    """Return the event's user ID: the first non-null of sender, reacting user and subscriber."""
    return expr("coalesce(message_from, reaction_from, subscription_user)")


def kind_flags() -> dict[str, Column]:
    """Return the 0/1 indicator columns `is_msg`, `is_react` and `is_sub`."""
    return {
        "is_msg": expr("CAST(message_id IS NOT NULL AS INT)"),
        "is_react": expr("CAST(reaction_from IS NOT NULL AS INT)"),
        "is_sub": expr("CAST(subscription_user IS NOT NULL AS INT)"),
    }
