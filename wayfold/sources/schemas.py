"""Schema definitions and validation for the raw inputs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EVENT_RECORD = (
    StructType()
    .add("message_id", LongType())
    .add("message_from", LongType())
    .add("message_to", LongType())
    .add("message_ts", TimestampNTZType())
    .add("datetime", TimestampNTZType())
    .add("reaction_from", LongType())
    .add("subscription_user", LongType())
    .add("subscription_channel", LongType())
    .add("registration_user", LongType())
    .add("message", StringType())
)
EVENT_LOG = (
    StructType()
    .add("event_id", LongType())
    .add("date", DateType())
    .add("lat", DoubleType())
    .add("lon", DoubleType())
    .add("event", EVENT_RECORD)
)
INBOX = StructType([*EVENT_LOG, StructField("delivered_on", DateType())])
CITY_FILE = StructType(
    [StructField(name, StringType()) for name in ("id", "city", "lat", "lng")]
)
PLACE_FILE = StructType(
    [StructField(name, StringType()) for name in ("id", "place", "lat", "lng")]
)
TIMEZONES = (
    StructType()
    .add("city", StringType())
    .add("timezone", StringType())
    .add("major", BooleanType())
)


class SchemaMismatch(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Validate that every expected field exists with the right type. Extra fields and field order are ignored."""
    mismatches = list(_iter_schema_mismatches(actual, expected, prefix=""))
    if mismatches:
        raise SchemaMismatch(f"{source}: {'; '.join(mismatches)}")


def _iter_schema_mismatches(
    actual: StructType, expected: StructType, prefix: str
) -> Iterator[str]:
    actual_types = {field.name: field.dataType for field in actual}
    for field in expected:
        field_path = prefix + field.name
        expected_type = field.dataType
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            yield f"{field_path} is missing"
        elif isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            yield from _iter_schema_mismatches(
                actual_type, expected_type, f"{field_path}."
            )
        elif actual_type != expected_type:
            yield f"{field_path} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
