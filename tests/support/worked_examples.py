"""Small synthetic event logs with hand-computed expected results, each covering its report's edge cases."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from tests.support.tables import (
    DARWIN,
    MELBOURNE,
    PERTH,
    SYDNEY,
    with_delivery_date,
    event,
    message,
    north_of,
    reaction,
    subscription,
)

JAN, FEB, MAR = (date(2022, month, 1) for month in (1, 2, 3))
DAY = "2022-03-01"


@dataclass(frozen=True)
class Example:
    """A report test case: input events, columns to check, sorted expected rows and any additional raw tables."""

    log: list[dict]
    columns: str
    rows: list[tuple]
    tables: dict = field(default_factory=dict)


def day(month: int, day_of_month: int) -> date:
    return date(2022, month, day_of_month)


def make_daily_messages(user_id: int, *cities: tuple) -> list[dict]:
    """Build one message per city on consecutive days, starting on 1 March."""
    return [
        message(user_id, str(day(3, day_of_month)), city)
        for day_of_month, city in enumerate(cities, start=1)
    ]


def at_home(user_id: int, city: tuple) -> list[dict]:
    """Build messages spanning the minimum stay for `city` to qualify as the user's home."""
    return [message(user_id, "2022-01-01", city), message(user_id, "2022-01-28", city)]


def make_messages_near_perth(**km_by_user: float) -> list[dict]:
    return [
        message(int(user_key[1:]), DAY, north_of(PERTH, km))
        for user_key, km in km_by_user.items()
    ]


def make_subscriptions(channel_id: int, *user_ids: int) -> list[dict]:
    return [subscription(user_id, channel_id) for user_id in user_ids]


def places(*points: tuple) -> dict:
    return {
        "places": [
            (str(place_id), "Spot", *map(str, point))
            for place_id, point in enumerate(points, start=9)
        ]
    }


def numbered(*rows: dict) -> list[dict]:
    return [{**row, "event_id": event_id} for event_id, row in enumerate(rows, start=1)]


LAKE_EXAMPLES = {
    "event_quality_report": Example(
        [
            *[message(1, DAY, (0.0, 0.0), reaction_from=2)] * 3,
            {**event(DAY), "event": None},
            message(1, "2022-02-28 23:59:59", (None, 5.0), filed=DAY),
            message(1, "2022-03-02", (float("nan"), 5.0), filed=DAY),
        ],
        "events repeats no_position half_position bad_position zero_position no_actor mixed_kind no_time filed_late"
        " clock_ahead",
        [(4, 2, 1, 1, 1, 1, 1, 1, 1, 1, 1)],
    ),
    "timezone_map_audit": Example(
        [
            event("2022-03-01 13:30", DARWIN),
            event(DAY, DARWIN),
            event(None, DARWIN, DAY),
            event(DAY, PERTH),
        ],
        "city events time_differs day_differs",
        [
            ("Darwin", 2, 2, 1),
            ("Melbourne", 0, 0, 0),
            ("Perth", 1, 0, 0),
            ("Sydney", 0, 0, 0),
        ],
    ),
    "events_flat": Example(
        [event("2022-01-01", (91.0, 5.0), reaction_from=2, subscription_user=3)] * 2,
        "month week lat lon actor is_msg is_react is_sub",
        [(JAN, date(2021, 12, 27), None, None, 2, 0, 1, 1)],
    ),
    "automated_accounts": Example(
        [
            *(message(1, DAY, to=100 + i) for i in range(24)),
            *(message(2, str(day(3, 1 + i // 4)), to=100 + i) for i in range(24)),
            *(message(3, DAY) for _ in range(24)),
            *(message(4, DAY, to=5) for _ in range(24)),
            *(message(user_id, DAY, to=4) for user_id in range(5, 12)),
        ],
        "user_id messages active_days recipients answered",
        [(1, 24, 1, 24, 0)],
    ),
    "delivery_lateness": Example(
        [],
        "new_events late_events over_a_week_late days_reopened most_days_late",
        [(4, 3, 1, 2, 8)],
        {
            "inbox": with_delivery_date(
                "2022-06-09",
                *(event(str(day(6, day_of_month))) for day_of_month in (1, 2, 2, 10)),
            )
        },
    ),
}

TRAVEL_EXAMPLES = {
    "city_changes": Example(
        [
            message(1, None, PERTH, filed="2022-03-09"),
            *make_daily_messages(1, SYDNEY, SYDNEY, PERTH),
        ],
        "date prev_city city left_at",
        [
            (MAR, "Perth", "Sydney", None),
            (day(3, 3), "Sydney", "Perth", datetime(2022, 3, 2)),
            (day(3, 9), None, "Perth", None),
        ],
    ),
    "city_flows": Example(
        [
            *make_daily_messages(1, SYDNEY, PERTH, SYDNEY, PERTH),
            *make_daily_messages(2, SYDNEY, DARWIN),
        ],
        "from_city to_city moves users share net_moves",
        [
            ("Perth", "Sydney", 1, 1, 1.0, -1),
            ("Sydney", "Darwin", 1, 1, 1 / 3, 1),
            ("Sydney", "Perth", 2, 1, 2 / 3, 1),
        ],
    ),
    "home_relocations": Example(
        [
            *(
                *at_home(1, SYDNEY),
                *make_daily_messages(1, DARWIN, PERTH),
                message(1, "2022-03-29", PERTH),
            ),
            *(
                *at_home(2, SYDNEY),
                *make_daily_messages(2, PERTH),
                message(2, "2022-03-27", PERTH),
            ),
        ],
        "user_id from_city to_city left_on arrived_on stays_between",
        [(1, "Sydney", "Perth", day(1, 28), day(3, 2), 1)],
    ),
    "trips_from_home": Example(
        [
            message(1, "2021-12-30", DARWIN),
            *at_home(1, SYDNEY),
            *make_daily_messages(1, PERTH, DARWIN, PERTH, SYDNEY, DARWIN),
        ],
        "trip_no route start_date end_date returned",
        [
            (1, ["Perth", "Darwin", "Perth"], MAR, day(3, 3), True),
            (2, ["Darwin"], day(3, 5), day(3, 5), False),
        ],
    ),
    "frequent_routes": Example(
        [
            *make_daily_messages(1, *[SYDNEY, PERTH] * 2, SYDNEY),
            *make_daily_messages(2, SYDNEY, PERTH, SYDNEY),
            *make_daily_messages(3, SYDNEY, PERTH, DARWIN),
        ],
        "city_1 city_2 city_3 users passages confidence",
        [("Sydney", "Perth", "Sydney", 2, 3, 0.75)],
    ),
    "user_mobility": Example(
        [
            *make_daily_messages(
                1, PERTH, north_of(PERTH, 10), PERTH, north_of(PERTH, 10)
            ),
            *make_daily_messages(2, DARWIN),
        ],
        "user_id messages cities path_km gyration_km city_entropy",
        [(1, 4, 1, 30.0, 5.0, 0.0), (2, 1, 1, 0.0, 0.0, 0.0)],
    ),
    "impossible_travel": Example(
        numbered(
            *(
                reaction(1, f"{DAY} {time}", north_of(PERTH, km))
                for time, km in (
                    ("00:00", 0),
                    ("00:00", 99),
                    ("00:00", 200),
                    ("01:00", 1199),
                    ("01:30", 1700),
                )
            )
        ),
        "event_id prev_event_id distance_km seconds speed_kmh",
        [(3, 2, 101.0, 0.0, None), (5, 4, 501.0, 1800.0, 1002.0)],
    ),
    "hosts_for_visitors": Example(
        [
            *(
                *at_home(1, SYDNEY),
                *make_daily_messages(1, PERTH),
                *at_home(2, PERTH),
                *at_home(3, PERTH),
            ),
            *(*at_home(4, PERTH), *make_daily_messages(4, DARWIN)),
            *(
                message(sender_id, DAY, to=recipient_id)
                for sender_id, recipient_id in ((1, 2), (2, 1), (1, 3), (1, 4), (4, 1))
            ),
        ],
        "user_id host_id city",
        [(1, 2, "Perth")],
    ),
}

ZONE_EXAMPLES = {
    "first_seen": Example(
        [
            *(
                reaction(1, "2022-02-01"),
                reaction(1, DAY, SYDNEY),
                message(1, None, PERTH, filed=DAY),
            ),
            *(event("2022-03-04", registration_user=user_id) for user_id in (1, 2)),
        ],
        "user_id first_date zone_id days_to_first",
        [(1, MAR, "3", -3)],
    ),
    "zone_registrations": Example(
        [
            reaction(1, DAY, PERTH),
            *(
                event("2022-02-01", registration_user=user_id)
                for user_id in (1, 1, 2, 3)
            ),
        ],
        "month zone_id first_seen registered",
        [(FEB, None, 0, 2), (FEB, "3", 0, 1), (MAR, "3", 1, 0)],
    ),
    "locate_unlocated_events": Example(
        numbered(
            *(
                message(1, DAY, SYDNEY),
                message(1, DAY, PERTH),
                reaction(1, f"{DAY} 00:00:01", DARWIN),
            ),
            *(
                reaction(1, "2022-02-28"),
                reaction(1, DAY),
                reaction(1, f"{DAY} 00:00:02.9"),
            ),
            message(1, None, filed=DAY),
        ),
        "event_id source_event_id zone_id age_seconds",
        [(4, None, None, None), (5, 2, "3", 0), (6, 2, "3", 2), (7, None, None, None)],
    ),
    "zone_daily_population": Example(
        [
            *make_daily_messages(1, SYDNEY, PERTH),
            *make_daily_messages(2, PERTH),
            event("2022-03-03"),
        ],
        "date zone_id users seen_that_day",
        [
            (MAR, "1", 1, 1),
            (MAR, "3", 1, 1),
            (day(3, 2), "3", 2, 1),
            (day(3, 3), "3", 2, 0),
        ],
    ),
    "residents_and_visitors": Example(
        [
            *at_home(1, SYDNEY),
            *make_daily_messages(1, PERTH, PERTH, PERTH),
            *make_daily_messages(2, PERTH),
        ],
        "month city residents visitors no_home visitor_message_share",
        [(JAN, "Sydney", 1, 0, 0, 0.0), (MAR, "Perth", 0, 1, 1, 0.75)],
    ),
    "zone_local_hour_activity": Example(
        [
            message(1, "2022-04-02 15:30", SYDNEY),
            event("2022-04-02 16:30", SYDNEY),
            event("2022-04-03 14:00", SYDNEY),
        ],
        "weekday hour events messages users share",
        [(1, 0, 1, 0, 0, 1 / 3), (7, 2, 2, 1, 1, 2 / 3)],
    ),
    "zone_retention_cohorts": Example(
        [
            reaction(1, "2022-02-01"),
            *make_daily_messages(1, PERTH),
            reaction(2, "2022-03-06", PERTH),
            reaction(1, "2022-03-14"),
        ],
        "cohort_week weeks_since cohort_size active_users retention",
        [(day(2, 28), 0, 2, 2, 1.0), (day(2, 28), 2, 2, 1, 0.5)],
    ),
    "zone_rolling_active_users": Example(
        [reaction(1, DAY, PERTH), reaction(1, DAY, PERTH), event("2022-04-30")],
        "date users_1d users_7d users_28d",
        [
            (day(3, day_of_month), int(day_of_month == 1), int(day_of_month <= 7), 1)
            for day_of_month in range(1, 29)
        ],
    ),
    "zone_top_channels": Example(
        [
            *make_messages_near_perth(u1=0, u2=0),
            *make_daily_messages(3, SYDNEY),
            *make_subscriptions(9, 1, 1, 2, 4),
            *make_subscriptions(8, 1),
            *make_subscriptions(7, 2, 3),
        ],
        "zone_id rank channel_id subscribers lift",
        [
            ("1", 1, 7, 1, 1.5),
            ("3", 1, 9, 2, 1.5),
            ("3", 2, 7, 1, 0.75),
            ("3", 3, 8, 1, 1.5),
        ],
    ),
    "channel_locality": Example(
        [
            *make_daily_messages(1, PERTH),
            *make_daily_messages(2, MELBOURNE),
            *make_subscriptions(7, 1, 2, 3),
        ],
        "subscribers zones main_zone_id main_zone_share",
        [(2, 2, "2", 0.5)],
    ),
    "zone_message_flows": Example(
        [
            *make_daily_messages(2, PERTH, DARWIN),
            *(
                message(1, event_time, SYDNEY, to=2)
                for event_time in ("2022-02-28", DAY, f"{DAY} 23:59")
            ),
            message(1, DAY, SYDNEY, to=1),
        ],
        "month from_zone to_zone messages user_pairs",
        [(MAR, "1", "3", 2, 1)],
    ),
    "zone_activity_spikes": Example(
        [
            reaction(user_id, event_time, city)
            for event_time, city, user_count in (
                *(
                    ("2022-02-01", PERTH, 10),
                    (DAY, PERTH, 5),
                    ("2022-02-01", SYDNEY, 11),
                    (DAY, SYDNEY, 5),
                ),
                *((DAY, DARWIN, 5), (DAY, MELBOURNE, 4), ("2022-02-28", MELBOURNE, 9)),
            )
            for user_id in range(user_count)
        ],
        "zone_id date users baseline ratio",
        [("3", MAR, 5, 2.5, 2.0), ("4", MAR, 5, 0.0, None)],
    ),
}

# Perth local time: two Monday-night events at one place, one early on Tuesday at another, then work-hour cases on Tuesday and Saturday.
_WEEK_EVENTS = [
    *(reaction(1, "2022-02-28 12:00", PERTH), reaction(1, "2022-02-28 13:00", PERTH)),
    reaction(1, "2022-02-28 21:59", north_of(PERTH, 5)),
    *(
        reaction(1, "2022-03-01 01:00", PERTH),
        reaction(1, "2022-03-05 01:00", north_of(PERTH, 5)),
    ),
    reaction(2, "2022-03-01 08:59", PERTH),
    reaction(3, "2022-03-01 09:00", PERTH),
]

PLACE_EXAMPLES = {
    "home_and_work_places": Example(
        _WEEK_EVENTS,
        "user_id home_place_id home_days work_place_id work_days",
        [(1, "10", 1, "9", 1), (2, None, 0, "9", 1)],
        places(PERTH, north_of(PERTH, 5)),
    ),
    "zone_commutes": Example(
        _WEEK_EVENTS,
        "zone_id users commuters leaving_zone mean_commute_km",
        [("3", 1, 1, 0, 5.0)],
        places(PERTH, north_of(PERTH, 5)),
    ),
    "activity_heatmap": Example(
        [message(1, DAY, (-0.001, 1.255)), event(DAY, (-0.002, 1.256)), event(DAY)],
        "cells_per_degree cell_y cell_x events messages users",
        [(1, -1, 1, 2, 1, 1), (10, -1, 12, 2, 1, 1), (100, -1, 125, 2, 1, 1)],
    ),
    "directory_coverage_gaps": Example(
        [
            *make_messages_near_perth(u1=49, u2=51, u3=66),
            event(DAY, north_of(PERTH, 64)),
        ],
        "place_id events users mean_city_km",
        [("9", 2, 1, 57.5)],
        places(north_of(PERTH, 55)),
    ),
    "colocation_encounters": Example(
        [
            reaction(2, "2022-03-01 23:45", (0.0, 179.999)),
            reaction(1, "2022-03-02 00:15", (0.0, -179.999)),
            reaction(3, "2022-03-02 00:45:01", (0.0, -179.999)),
        ],
        "user_left user_right days first_at min_distance_km",
        [(1, 2, 1, datetime(2022, 3, 1, 23, 45), 0.002 * 111.194927)],
    ),
    "radius_coverage": Example(
        make_messages_near_perth(u1=0, u2=1.5, u3=20),
        "radius_km users with_neighbour",
        [(1, 3, 0), (2, 3, 2), (5, 3, 2), (10, 3, 2), (25, 3, 3), (50, 3, 3)],
    ),
}

SOCIAL_EXAMPLES = {
    "channel_subscriptions": Example(
        [
            *[subscription(1, 7, DAY)] * 2,
            subscription(1, 7, str(FEB)),
            *make_subscriptions(7, 2, None),
            subscription(3, None),
        ],
        "user_id channel_id first_date times channel_size",
        [(1, 7, FEB, 2, 2), (2, 7, JAN, 1, 2)],
    ),
    "contact_pairs": Example(
        [
            *[message(2, DAY, to=1)] * 2,
            message(2, "2022-01-01", to=1, message_id=None),
            message(3, DAY, to=3),
        ],
        "u1 u2 sent_by_u1 sent_by_u2 mutual first_date last_date",
        [(1, 2, 0, 2, False, JAN, MAR)],
    ),
    "ranked_recommendations": Example(
        [
            *make_messages_near_perth(u1=0, u2=0.9, u3=0.8, u4=0.1),
            *(
                *make_subscriptions(5, 1, 2),
                *make_subscriptions(6, 1, 2),
                *make_subscriptions(7, 1, 3),
                *make_subscriptions(8, 1, 4),
            ),
            *(message(9, DAY, to=1), message(3, "2022-01-01", to=9)),
        ],
        "user_id rank candidate_id shared_channels common_contacts",
        [
            (1, 1, 2, 2, 0),
            (1, 2, 3, 1, 1),
            (1, 3, 4, 1, 0),
            (2, 1, 1, 2, 0),
            (3, 1, 1, 1, 1),
            (4, 1, 1, 1, 0),
        ],
    ),
    "recommendation_funnel": Example(
        [
            *make_messages_near_perth(u1=0, u2=0.7, u3=0.1, u4=1.6),
            *make_subscriptions(7, 1, 2, 3),
            message(3, "2022-01-01", to=1),
        ],
        "zone_id users nearby sharing_channel recommended users_served",
        [("north", 2, 2, 1, 1, 1), ("south", 2, 2, 2, 1, 2)],
        {
            "cities": [
                ("south", "South", *map(str, PERTH)),
                ("north", "North", *map(str, north_of(PERTH, 1))),
            ]
        },
    ),
    "recommendation_backtest": Example(
        [
            *(
                *make_messages_near_perth(u1=0, u2=0.1, u3=0.2, u4=0.3),
                *make_subscriptions(7, 1, 2, 3),
                subscription(4, 7, "2022-05-01"),
            ),
            *(
                message(1, "2022-01-01", to=2),
                message(3, "2022-05-01", to=1),
                message(1, "2022-05-02", to=3),
            ),
            message(4, "2022-05-01", DARWIN, to=2),
        ],
        "recommended pairs converted conversion_rate",
        [(False, 3, 1, 1 / 3), (True, 2, 1, 0.5)],
    ),
    "contact_distance_bands": Example(
        [
            *(
                *make_messages_near_perth(u1=0, u2=0.99, u3=1.01, u4=1001),
                *make_subscriptions(7, 1, 3),
            ),
            *(
                message(1, "2022-01-01", to=recipient_id)
                for recipient_id in (2, 3, 4, 5)
            ),
            message(2, "2022-01-01", to=1),
        ],
        "band pairs mutual_pairs sharing_channel messages",
        [
            ("beyond", 1, 0, 0, 1),
            ("to_10km", 1, 0, 1, 1),
            ("to_1km", 1, 1, 0, 2),
            ("unknown", 1, 0, 0, 1),
        ],
    ),
}

EXAMPLES = (
    LAKE_EXAMPLES | TRAVEL_EXAMPLES | ZONE_EXAMPLES | PLACE_EXAMPLES | SOCIAL_EXAMPLES
)
