"""Publishing the incrementally updated marts as plain Parquet, one edition at a time."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfold.operators.changes import count_changes
from wayfold.operators.narrowing import prefilter_by_keys
from wayfold.operators.zones import ZoneIndex
from wayfold.plans.concurrency import run_concurrently
from wayfold.plans.incremental.friends import RecommendationStore
from wayfold.plans.incremental.ledger import ApplyBatch, BatchLedger
from wayfold.plans.incremental.users import UserMartStore
from wayfold.plans.incremental.zones import ZoneMartStore
from wayfold.sources.batches import AppendTable, KeyedTable
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import publish_mart
from wayfold.sources.workspace import new_work_folder

_STORES = {
    "user_mart": UserMartStore,
    "zone_mart": ZoneMartStore,
    "friend_recommendations": RecommendationStore,
}
_EDITIONS_SCHEMA = "edition INT, mart STRING, delivered_on DATE, row_count BIGINT, inserted BIGINT, updated BIGINT, deleted BIGINT"


def publish_deliveries(raw: RawLayer, output: str) -> DataFrame:
    """Apply each pending delivery to all three marts, publish them, and return the edition history.

    Edition 0 is built from the event log. Consumers read the `mart=` folders under `output`, where each edition
    overwrites the previous one; `state` is internal to this job. An edition is recorded only after all three marts
    are published, so an interrupted edition is republished on the next run.
    """
    zones = ZoneIndex(raw.cities())
    ledger = BatchLedger(raw, f"{output}/state")
    stores = {
        name: store_cls(raw.spark, f"{output}/state/{name}", zones)
        for name, store_cls in _STORES.items()
    }
    editions = AppendTable(raw.spark, f"{output}/editions", _EDITIONS_SCHEMA)
    default_handlers = {name: store.apply for name, store in stores.items()}

    def update_and_publish(
        name: str, handler: ApplyBatch, edition: int, events: DataFrame
    ) -> DataFrame:
        handler(edition, events)
        table = stores[name].table
        counts = count_edition_changes(
            table, edition, publish_mart(table.read(), output, name)
        )
        return counts.withColumn("mart", lit(name))

    def publish_edition(
        handlers: dict[str, ApplyBatch], edition: int, events: DataFrame
    ) -> None:
        steps = (
            partial(update_and_publish, name, handler, edition, events)
            for name, handler in handlers.items()
        )
        delivery_day, *reports = run_concurrently(
            partial(ledger.delivery_day, edition), *steps
        )
        metadata_columns = {
            "edition": lit(edition),
            "delivered_on": lit(delivery_day).cast("date"),
        }
        editions.append(
            edition, reduce(DataFrame.union, reports).withColumns(metadata_columns)
        )

    def make_backlog_handler(first_batch: int, events: DataFrame) -> ApplyBatch:
        backlog_handlers = {
            name: stores[name].for_backlog(first_batch, events)
            for name in ("user_mart", "zone_mart")
        }
        return partial(publish_edition, default_handlers | backlog_handlers)

    ledger.catch_up(
        partial(publish_edition, default_handlers), for_backlog=make_backlog_handler
    )
    return editions.read()


def count_edition_changes(
    table: KeyedTable, edition: int, published: DataFrame
) -> DataFrame:
    """Return `row_count, inserted, updated, deleted` for the published rows, relative to the previous edition.

    Only keys written by the edition's batch can differ, so the other rows are counted without being compared.
    """
    written_keys = table.keys_written(edition)
    previous, current = (
        prefilter_by_keys(df, written_keys)
        for df in (table.read(before=edition), published)
    )
    row_count = lit(published.count()).cast("bigint").alias("row_count")
    return count_changes(previous, current, table.keys).select(
        row_count, "inserted", "updated", "deleted"
    )


def mart_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a new edition of the three marts after every delivery.

    One row per edition and mart, with its total, inserted, updated and deleted row counts.
    """
    return publish_deliveries(
        RawLayer.in_folder(spark, folder), new_work_folder(spark, "published")
    )
