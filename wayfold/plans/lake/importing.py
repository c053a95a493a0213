"""Import a legacy event log that has no declared schema or event IDs and stores numbers and timestamps as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    expr,
    lit,
    raise_error,
    rank,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType, TimestampType

from wayfold.functions.geo import is_located
from wayfold.limits import Limit
from wayfold.operators.narrowing import split_by_keys
from wayfold.operators.skew import find_hot_keys
from wayfold.sources import schemas
from wayfold.sources.events import ALL_DAYS, DateRange, read_log
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import read_with_schema_of, overwrite_days
from wayfold.sources.workspace import materialize

# Number of low bits in an event ID that hold the per-day sequence number. The high bits hold the date.
_SEQUENCE_BITS = 41
_VALUE_COLUMNS = schemas.EVENT_LOG.names[1:]


def conform_to_schema(log: DataFrame) -> DataFrame:
    """Cast the log to the declared schema, filling missing `event` fields with null and dropping extra ones.

    In Spark's default ANSI mode, an invalid cast fails the job instead of silently dropping the value from every
    mart. A missing column also fails the job; only `event_id` is optional.
    """
    if missing_columns := [name for name in _VALUE_COLUMNS if name not in log.columns]:
        raise schemas.SchemaMismatch(f"the log lacks {', '.join(missing_columns)}")
    source_schema: StructType = log.schema["event"].dataType
    fields = [
        (
            _cast_field(
                f"event.{field.name}",
                source_schema[field.name].dataType,
                field.dataType,
            ).alias(field.name)
            if field.name in source_schema.names
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in schemas.EVENT_RECORD
    ]
    typed_log = log.withColumns(
        {
            "date": coalesce(
                col("date").cast("date"), raise_error("the log has a row without date")
            ),
            "lat": col("lat").cast("double"),
            "lon": col("lon").cast("double"),
            "event": when(col("event").isNotNull(), struct(*fields)),
        }
    )
    id_columns = [col("event_id").cast("bigint")] if "event_id" in log.columns else []
    return typed_log.select(*id_columns, *_VALUE_COLUMNS)


def deduplicate_and_assign_ids(log: DataFrame) -> DataFrame:
    """Deduplicate rows, count their occurrences in `copies`, and add `event_id` if the column is missing.

    The ID combines the event's date with its rank by content within that date. It is therefore deterministic,
    regardless of row order, duplicates or which other dates are imported.

    The rows are shuffled once. The result is clustered by date and can be written by date without repartitioning.
    """
    content_columns = [name for name in log.columns if name != "date"]
    window = Window.partitionBy("date", "block").orderBy("lot", *content_columns)
    ranked = _with_hash_blocks(log).select(
        *log.columns,
        "block",
        F.sum("copies")
        .over(window.rangeBetween(Window.currentRow, Window.currentRow))
        .alias("copies"),
        (dense_rank().over(window) - 1).alias("position"),
        (row_number().over(window) == rank().over(window)).alias("is_first"),
    )
    events = materialize(ranked.filter("is_first").drop("is_first"))
    if "event_id" in log.columns:
        return events.drop("block", "position")
    sizes = events.groupBy("date", "block").count()
    offsets = sizes.selectExpr(
        "date",
        "block",
        "sum(count) OVER (PARTITION BY date ORDER BY block) - count AS start",
    )
    event_id_sql = (
        f"unix_date(date) * {2**_SEQUENCE_BITS}L + start + position AS event_id"
    )
    return events.join(broadcast(offsets), ["date", "block"]).selectExpr(
        event_id_sql, *_VALUE_COLUMNS, "copies"
    )


def _with_hash_blocks(log: DataFrame) -> DataFrame:
    """Add `copies`, a content hash (`lot`) and `block`, which splits skewed dates into equal hash ranges."""
    # Adding zero normalises -0.0 to 0.0, so it doesn't matter which duplicate is kept.
    normalised = log.withColumns({name: col(name) + 0.0 for name in ("lat", "lon")})
    hashed = normalised.withColumns({"lot": xxhash64(*log.columns), "copies": lit(1)})
    hot_dates = find_hot_keys(log, ["date"], Limit.FILE_ROWS)
    if hot_dates is None:
        return hashed.withColumn("block", lit(0))
    if find_hot_keys(hashed, ["lot"], Limit.FILE_ROWS) is not None:
        # Duplicates share a hash and can't be split across ranges, so pre-aggregate if they would overflow a block.
        hashed = hashed.groupBy(*log.columns, "lot").agg(expr("count(*) AS copies"))
    num_blocks_sql = f"coalesce(ceil(key_rows / {Limit.FILE_ROWS.of(log)}), 1)"
    block_sql = (
        f"shiftright((shiftright(lot, 32) + {2**31}L) * {num_blocks_sql}, 32) AS block"
    )
    return hashed.join(hot_dates, "date", "left").selectExpr(*hashed.columns, block_sql)


def _cast_field(name: str, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, TimestampType):
        # A plain cast would return the wall-clock time in the session time zone.
        return expr(
            f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * unix_micros({name})"
        )
    return col(name).cast(target_type)


def import_log(
    raw: RawLayer, output: str, days: DateRange = ALL_DAYS, convert: bool = False
) -> DataFrame:
    """Assign stable event IDs to a log that has none, and write it to `events` under `output`, partitioned by date.

    Identical rows are deduplicated, and the `repeats` table records which events had duplicates. The log must match
    the declared schema unless `convert` is set. Only the given days are overwritten. Returns the stored events for
    those days, flattened and with their `copies` count.
    """
    path = raw.path_of("events")
    log = raw.spark.read.parquet(path)
    if not convert:
        schemas.check_schema(log.schema, schemas.EVENT_LOG[1:], path)
    events = deduplicate_and_assign_ids(conform_to_schema(log.filter(days.condition())))
    overwrite_days(events.drop("copies"), f"{output}/events", "date", days)
    duplicates = events.filter("copies > 1").select("event_id", "copies", "date")
    overwrite_days(
        duplicates.hint("rebalance", "date"), f"{output}/repeats", "date", days
    )

    copy_counts = (
        read_with_schema_of(duplicates, f"{output}/repeats")
        .filter(days.condition())
        .drop("date")
    )
    candidates, unique = split_by_keys(
        read_log(raw.spark, f"{output}/events", days), copy_counts.select("event_id")
    )
    stored = candidates.join(copy_counts, "event_id", "left").unionByName(
        unique, allowMissingColumns=True
    )
    coordinates = (when(is_located(), col(name)).alias(name) for name in ("lat", "lon"))
    return stored.select(
        "event_id",
        "date",
        *coordinates,
        "event.*",
        expr("coalesce(copies, 1) AS copies"),
    )
