"""Builders for raw-layer test tables. All users, messages and places are synthetic."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfold.sources import schemas

SYDNEY = (-33.86, 151.21)
MELBOURNE = (-37.81, 144.96)
PERTH = (-31.95, 115.86)
DARWIN = (-12.44, 130.84)
NULL_LOCATION = (None, None)

CITIES = (
    ("1", "Sydney", "-33,86", "151,21"),
    ("2", "Melbourne", "-37,81", "144,96"),
    ("3", "Perth", "-31,95", "115,86"),
    ("4", "Darwin", "-12,44", "130,84"),
)
TIMEZONES = (
    ("Sydney", "Australia/Sydney", True),
    ("Melbourne", "Australia/Melbourne", True),
    ("Perth", "Australia/Perth", True),
    ("Darwin", "Australia/Darwin", False),
)

_event_ids = itertools.count(1)


def event(
    event_time: str | None = "2022-03-01",
    where: tuple = NULL_LOCATION,
    filed: str | None = None,
    **payload: object,
) -> dict:
    """Build an event log row with the next ID. Its `date` is `filed` if given, otherwise the date of `event_time`."""
    return {
        "event_id": next(_event_ids),
        "date": date.fromisoformat(filed or event_time[:10]),
        "lat": where[0],
        "lon": where[1],
        "event": {
            "datetime": event_time and datetime.fromisoformat(event_time),
            **payload,
        },
    }


def message(
    sender_id: int,
    event_time: str | None,
    where: tuple = NULL_LOCATION,
    to: int | None = None,
    **overrides: object,
) -> dict:
    payload = {
        "message_id": 1,
        "message_from": sender_id,
        "message_to": to,
        "message_ts": event_time and datetime.fromisoformat(event_time),
    }
    return event(event_time, where, **{**payload, **overrides})


def reaction(user_id: int, event_time: str, where: tuple = NULL_LOCATION) -> dict:
    return event(event_time, where, reaction_from=user_id)


def subscription(
    user_id: int,
    channel: int,
    event_time: str = "2022-01-01",
    where: tuple = NULL_LOCATION,
) -> dict:
    return event(
        event_time, where, subscription_user=user_id, subscription_channel=channel
    )


def with_delivery_date(delivery_date: str, *rows: dict) -> list[dict]:
    return [{**row, "delivered_on": date.fromisoformat(delivery_date)} for row in rows]


def north_of(point: tuple[float, float], km: float) -> tuple[float, float]:
    return point[0] + km / 111.19492664455873, point[1]


def write_table(path: Path, schema: StructType, rows: Iterable[dict | tuple]) -> None:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def append_events(data_dir: str | Path, events: Iterable[dict]) -> None:
    """Append a Parquet part file to the event log in `data_dir`."""
    log_dir = Path(data_dir) / "geo_events.parquet"
    write_table(
        log_dir / f"part-{len(list(log_dir.glob('*'))):03}.parquet",
        schemas.EVENT_LOG,
        events,
    )


def write_inbox(data_dir: str | Path, inbox: Iterable[dict]) -> None:
    write_table(Path(data_dir) / "event_inbox.parquet", schemas.INBOX, inbox)


def write_tables(
    data_dir: Path,
    events: Sequence[dict] = (),
    cities: Sequence = CITIES,
    inbox: Sequence = (),
    places: Sequence = (),
) -> str:
    """Write all raw-layer tables to `data_dir` and return its path."""
    append_events(data_dir, events)
    write_inbox(data_dir, inbox)
    write_table(data_dir / "geo_cities.parquet", schemas.CITY_FILE, cities)
    write_table(data_dir / "geo_places.parquet", schemas.PLACE_FILE, places)
    write_table(data_dir / "city_timezones.parquet", schemas.TIMEZONES, TIMEZONES)
    return str(data_dir)
