"""A small synthetic raw layer covering every edge case and data quality issue the jobs must handle.

The data is skewed: one account sends a third of the messages, one channel has a third of the subscriptions, and
many users share one location. Users are placed at a pole, across the antimeridian and on a zone boundary. IDs
include the int64 minimum and maximum. Timestamps can be tied, null, ahead of the event date or reset to 1970.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from tests.support import tables
from tests.support.tables import DARWIN, MELBOURNE, PERTH, SYDNEY

CITIES = (
    *tables.CITIES,
    ("10", "Sydney", " -33.50 ", "150,80"),
    ("11", "sydney ", "-34,40", "150,90"),
    ("30", "Twin; O'Perth", "-31,95", "115,86"),
    ("100", "Méridien", "-17", "179,9"),
    ("101", "Dateline East", "-17", "-179,9"),
    ("12", "Pole Camp", "-89,5", "0"),
    ("13", None, "-35", "149"),
    ("14", "Swapped", "151,2", "-33,8"),
    ("15", "Not a number", "NaN", "n/a"),
    ("16", "Two commas", "-33,8,6", "151,2"),
    ("17", "Blank", None, ""),
)

_AREAS = (
    SYDNEY,
    SYDNEY,
    MELBOURNE,
    PERTH,
    DARWIN,
    (-33.5, 150.8),
    (-34.4, 150.9),
    (-17, 180),
    (-90, 0),
    (-25, 133),
)
_INVALID_POSITIONS = ((None, None),) * 5 + (
    (-33.9, None),
    (None, 151.2),
    (math.nan, 151.2),
    (999.0, 999.0),
    (0.0, 0.0),
)
_BUSY_USER, _BUSY_CHANNEL = 17, 3
_USERS = (*range(-2, 58), 2**63 - 1, -(2**63))
_BUSY_DAYS = (
    datetime(2022, 4, 2, 15),
    datetime(2022, 4, 30, 23),
    datetime(2022, 5, 1, 3),
)


class EdgeCaseData:
    """Generate `events`, `inbox` and `places` rows, deterministically for a given seed."""

    def __init__(self, seed: int = 0, size: int = 1500) -> None:
        self._random = random.Random(seed)
        self._ids = iter(self._random.sample(range(-1000, 10 * size), 2 * size))
        self._homes = {user_id: self._random.choices(_AREAS, k=2) for user_id in _USERS}
        self.events = self._with_copies([self._event() for _ in range(size)])
        self.inbox = self._with_copies(self._deliveries(size // 8))
        self.places = self._places()
        self.events += self._burst(size // 5)

    def _burst(self, count: int) -> list[dict]:
        """Generate a single-day burst of messages from an automated account, with unique event IDs."""
        messages = (tables.message(777, "2022-02-02", to=i % 3) for i in range(count))
        return [
            {**message, "event_id": event_id}
            for event_id, message in enumerate(messages, start=-9000)
        ]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _near(
        self, area: tuple[float, float], jitter_deg: float
    ) -> tuple[float, float]:
        lat, lon = (
            coord + self._random.uniform(-jitter_deg, jitter_deg) for coord in area
        )
        if area[0] == -90:
            return -90 + abs(lat + 90), self._random.uniform(-180, 180)
        return lat, (lon + 180) % 360 - 180

    def _position(self, user_id: int, event_time: datetime) -> tuple:
        if self._chance(0.15):
            return self._random.choice(_INVALID_POSITIONS)
        if self._chance(0.3 if user_id == _BUSY_USER else 0.12):
            return self._near(self._random.choice(_AREAS), 0.005)
        if user_id % 4 == 0:
            return -17.0, 179.9995 if user_id % 3 else -179.9992
        return self._near(
            self._homes[user_id][
                user_id % 3 == 0 and event_time > datetime(2022, 3, 15)
            ],
            0.005,
        )

    def _record(self, user_id: int, event_time: datetime) -> dict:
        payload = {
            "datetime": None if self._chance(0.04) or user_id == 5 else event_time
        }
        if self._chance(0.65):
            recipient_id = (
                self._random.choice(_USERS)
                if user_id == _BUSY_USER
                else user_id % 60 ^ self._random.randrange(6)
            )
            payload |= {
                "message_id": (
                    None if self._chance(0.05) else self._random.randrange(10**6)
                ),
                "message_from": None if self._chance(0.03) else user_id,
                "message_to": recipient_id if self._chance(0.5) else None,
                "message_ts": None if self._chance(0.1) else event_time,
                "message": self._random.choice([None, "", 'héllo;\n"there"']),
            }
        if self._chance(0.15):
            payload["reaction_from"] = (
                user_id if self._chance(0.8) else self._random.choice(_USERS)
            )
        if self._chance(0.15):
            channel_id = (
                _BUSY_CHANNEL if self._chance(0.33) else self._random.randrange(14)
            )
            payload |= {
                "subscription_user": None if self._chance(0.05) else user_id,
                "subscription_channel": None if self._chance(0.05) else channel_id,
            }
        if self._chance(0.03):
            payload["registration_user"] = user_id
        return payload

    def _event(self) -> dict:
        user_id = _BUSY_USER if self._chance(0.33) else self._random.choice(_USERS)
        base_time = datetime(2021, 12, 30) + timedelta(
            hours=self._random.randrange(152 * 24)
        )
        base_time = self._random.choice(_BUSY_DAYS) if self._chance(0.3) else base_time
        event_time = base_time + timedelta(
            minutes=15 * self._random.randrange(9), microseconds=self._chance(0.2)
        )
        lat, lon = (
            (None, None)
            if user_id in (8, 9, 10, 11, 13)
            else self._position(user_id, event_time)
        )
        partition_date = event_time.date() + timedelta(
            days=self._random.choice([-2, 9]) if self._chance(0.05) else 0
        )
        payload = self._record(
            user_id, datetime(1970, 1, 1) if self._chance(0.01) else event_time
        )
        return {
            "event_id": next(self._ids),
            "date": partition_date,
            "lat": lat,
            "lon": lon,
            "event": None if self._chance(0.02) else payload,
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 20) + rows[:1] * 30
        return self._random.sample(rows, len(rows))

    def _deliveries(self, size: int) -> list[dict]:
        candidates = [self._event() for _ in range(size)] + self._random.sample(
            self.events, size // 10
        )
        candidates = list({row["event_id"]: row for row in candidates}.values())
        return [
            {
                **row,
                "delivered_on": date(2022, 6, day),
                "date": None if self._chance(0.08) else row["date"],
                "lat": -20.0 if self._chance(0.1) else row["lat"],
            }
            for day in (1, 2, 5)
            for row in self._random.sample(candidates, len(candidates) // 2)
        ]

    def _places(self) -> list[tuple]:
        points = [self._near(area, 0.02) for area in _AREAS[1:] for _ in range(6)]
        rows = [
            (f"Place {i % 9}", f"{lat:.5f}", f" {lon:.5f}")
            for i, (lat, lon) in enumerate(points)
        ]
        rows += rows[::7] + [
            (None, "-33,86", "151,21"),
            ("Lost", "unknown", "151"),
            ("Far", "-999,0", "-999,0"),
        ]
        return [
            (str(place_id), name, lat.replace(".", ","), lon)
            for place_id, (name, lat, lon) in enumerate(rows)
        ]
